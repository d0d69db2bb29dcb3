"""Centroid clustering of 64-component integer vectors by bit planes.

Bit p of all 64 components of a vector is packed into one 64-bit word.  The inner
product of two vectors is then the sum, over all pairs of their planes, of the
number of bits that both have set, weighted by the planes' powers of two.  All
distances and means are exact, so results don't depend on the partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetry.llm.stored import Stored

#: Components of a vector: the bits of a word.
WIDTH = 64
#: Vectors compared at a time.
ROWS = 2048
#: Bits of a component's magnitude up to which a squared distance fits 64 bits.
MAGNITUDE = 27


def pack(vectors: np.ndarray) -> np.ndarray:
    """Bit planes (vector, plane) of integer vectors, the lowest first.

    The last plane holds the signs; more copies of it would change nothing.
    """
    largest = int(max(vectors.max(initial=0), -1 - vectors.min(initial=0)))
    if largest >> MAGNITUDE:
        raise ValueError(f"components of {largest} are too large for exact distances")
    bits = ((vectors >> p & 1).astype(np.uint8) for p in range(largest.bit_length() + 1))
    return np.stack([np.packbits(b, axis=1, bitorder="little").view("<u8")[:, 0] for b in bits], axis=1)


def _place_values(planes: int) -> list[int]:
    return [1 << p for p in range(planes - 1)] + [-(1 << planes - 1)]


def dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products (row of a, row of b) of vectors given by their planes."""
    out = np.zeros((len(a), len(b)), np.int64)
    for p, x in enumerate(_place_values(a.shape[1])):
        for q, y in enumerate(_place_values(b.shape[1])):
            out += np.bitwise_count(a[:, p, None] & b[None, :, q]) * np.int64(x * y)
    return out


def squares(a: np.ndarray) -> np.ndarray:
    """Squared length of each vector."""
    values = _place_values(a.shape[1])
    return sum(np.bitwise_count(a[:, p] & a[:, q]) * np.int64(x * y) for p, x in enumerate(values) for q, y in enumerate(values))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equals, and its squared distance."""
    far = squares(centroids) - 2 * dots(vectors, centroids)
    best = far.argmin(1)
    return best, far[np.arange(len(best)), best] + squares(vectors)


def component_sums(vectors: np.ndarray, cluster: np.ndarray, k: int) -> np.ndarray:
    """Sum of the vectors of each cluster, by component."""
    members = (cluster == np.arange(k)[:, None]).astype(np.float64)
    out = np.zeros((k, WIDTH), np.int64)
    for p, value in enumerate(_place_values(vectors.shape[1])):
        plane = np.ascontiguousarray(vectors[:, p]).view(np.uint8).reshape(-1, WIDTH // 8)
        out += (members @ np.unpackbits(plane, axis=1, bitorder="little")).astype(np.int64) * value
    return out


def _unequal(planes: pa.ListArray) -> np.ndarray:
    """Rows with different numbers of planes as one array; signs fill what is missing."""
    sizes = np.asarray(planes.value_lengths())
    at = np.cumsum(sizes) - sizes
    wide = at[:, None] + np.minimum(np.arange(sizes.max(initial=1)), sizes[:, None] - 1)
    return planes.flatten().to_numpy().view(np.uint64)[wide]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for b in batches:
        for at in range(0, b.num_rows, ROWS):
            part = b.slice(at, ROWS)
            yield part.column("key"), _unequal(part.column("planes"))


def _packed(vectors: DataFrame) -> DataFrame:
    """Rows (key, planes) from rows (key, vector)."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                planes = pack(b.column("vector").flatten().to_numpy().reshape(-1, WIDTH))
                ends = pa.array(np.arange(b.num_rows + 1, dtype=np.int32) * planes.shape[1])
                lists = pa.ListArray.from_arrays(ends, pa.array(planes.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays([b.column("key"), lists], ["key", "planes"])

    return vectors.mapInArrow(convert, f"key {vectors.schema['key'].dataType.simpleString()}, planes array<bigint>")


def _totals(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Per cluster: sums by component, then the number of vectors and their
    summed distance.  Each task adds up its own; k rows per task are shuffled."""
    k, planes = len(centroids), pack(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, WIDTH + 2), np.int64)
        for _, vectors in _blocks(batches):
            cluster, distance = nearest(vectors, planes)
            total[:, :WIDTH] += component_sums(vectors, cluster, k)
            np.add.at(total, (cluster, WIDTH), 1)
            np.add.at(total, (cluster, WIDTH + 1), distance)
        cluster, column = np.nonzero(total)
        found = [pa.array(cluster), pa.array(column), pa.array(total[cluster, column])]
        yield pa.RecordBatch.from_arrays(found, ["cluster", "field", "total"])

    out = np.zeros((k, WIDTH + 2), np.int64)
    parts = packed.mapInArrow(add, "cluster bigint, field bigint, total bigint")
    for cluster, field, total in parts.groupBy("cluster", "field").agg(F.sum("total")).collect():
        out[cluster, field] = total
    return out


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Assign each vector to one of ``k`` centroids that move to their vectors' mean.

    ``vector`` is an array of integers; rows where it is null, has a null
    component or not exactly 64 take no part.  The first centroids are the
    vectors whose keys have the smallest hashes with ``seed``; a vector without
    key is never one of them but is assigned like any other.  Each of ``rounds``
    replaces every centroid that has vectors by their mean, rounded down.  Equal
    distances go to the smaller number.  With fewer than ``k`` vectors there are
    fewer centroids, and an empty table has an empty result.

    Returns the key, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all) and ``centroid``, its 64
    components.  Repeated rows are kept.  A component of 2^27 or more is an
    error, as distances would not be exact.
    """
    spark = vectors.sparkSession
    whole = F.col(vector).isNotNull() & (F.size(vector) == WIDTH) & F.forall(vector, lambda x: x.isNotNull())
    kept = vectors.where(whole).select(F.col(key).alias("key"), F.col(vector).cast("array<bigint>").alias("vector"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")).cast("binary"), 256)
    start = kept.where("key is not null").orderBy(drawn, "vector").limit(k).select("vector").collect()
    centroids = np.array([v for (v,) in start], np.int64).reshape(-1, WIDTH)
    out = f"key {kept.schema['key'].dataType.simpleString()}, cluster int, distance bigint"
    about = "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>"
    if not start:
        empty = spark.createDataFrame([], out).join(spark.createDataFrame([], about), "cluster")
        return empty.select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")

    packed = Stored(_packed(kept), "bit-planes").frame
    for _ in range(rounds):
        total = _totals(packed, centroids)
        n = total[:, WIDTH, None]
        centroids = np.where(n > 0, total[:, :WIDTH] // np.maximum(n, 1), centroids)
    inertia = _totals(packed, centroids)[:, WIDTH + 1].tolist()
    planes = pack(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, rows in _blocks(batches):
            cluster, distance = nearest(rows, planes)
            yield pa.RecordBatch.from_arrays([keys, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["key", "cluster", "distance"])

    known = [(i, inertia[i], sum(inertia), c) for i, c in enumerate(centroids.tolist())]
    assigned = packed.mapInArrow(assign, out).join(F.broadcast(spark.createDataFrame(known, about)), "cluster")
    return assigned.select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
