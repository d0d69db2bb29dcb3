"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window
from xxhash import xxh64_intdigest

from gridmetry.llm.components import connected_components
from gridmetry.session import cut_lineage

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Shingles counted at a time, which bounds the memory a long text takes.
BLOCK = 1 << 15


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles.

    Words are separated by ASCII white space; A-Z count as a-z.  A bit is set
    when more than half of the shingles' XXH64 hashes, repeats included, have
    it set.  A text with fewer words is one shingle; without words it is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        part = words[at : min(at + BLOCK, n) + shingle - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        h = np.fromiter(map(xxh64_intdigest, grams, repeat(seed)), "<u8")
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, keep: list[str], text: str = "text", shingle: int = 3) -> DataFrame:
    """Columns ``keep`` of each row and its text's ``fingerprint``, a signed bigint."""
    schema = docs.select(*keep).schema.add("fingerprint", T.LongType())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            marks = np.fromiter((fingerprint(t.as_py(), shingle) for t in b.column(len(keep))), np.uint64, b.num_rows)
            yield pa.RecordBatch.from_arrays([*b.columns[: len(keep)], pa.array(marks.view(np.int64))], [*keep, "fingerprint"])

    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(scan, schema)


def near_links(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links that connect every two distinct fingerprints at most
    ``max_distance`` (0 to 2) bits apart: pairs (a, b), not all of them.

    Each fingerprint enumerates the Hamming ball of radius 1 within each of
    its segments, the other segments unchanged, and is entered in the table
    under each of these values.  Two fingerprints at most two bits apart
    always meet under one value, and one value holds 65 at most; neighbours in
    that short list are linked once their whole distance is verified.  So the
    work grows with the number of fingerprints even where very many share a
    segment.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    segments, width = 4, 16
    ball = [F.col("fingerprint").bitwiseXOR(F.lit(1 << bit if bit < 63 else -(1 << 63)))
            for s in range(segments) for bit in range(s * width, (s + 1) * width)]
    entries = fingerprints.select("fingerprint").distinct().select(
        "fingerprint", F.explode(F.array(F.col("fingerprint"), *ball)).alias("value")
    )
    if max_distance == 2:
        table = Window.partitionBy("value").orderBy("fingerprint")
        met = entries.withColumn("other", F.lag("fingerprint").over(table)).where("other is not null")
    else:  # the fingerprint that has exactly this value
        exact = fingerprints.select(F.col("fingerprint").alias("other")).distinct()
        met = entries.join(exact, F.col("value") == F.col("other"))
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    return met.where((apart > 0) & (apart <= max_distance)).select(F.col("fingerprint").alias("a"), F.col("other").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """One row per document: doc_id, fingerprint (bigint), class_id, component_id.

    Documents are linked when their fingerprints differ in ``max_distance``
    bits or fewer, and grouped over any number of links.  class_id names the
    group by its least fingerprint, component_id by its smallest doc_id.  Rows
    with a null or repeated doc_id take part like any other; component_id is
    null only where a whole group has no ids.  Texts without words have
    fingerprint 0.
    """
    marked = cut_lineage(with_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), ["doc_id"], shingle=shingle))
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    found = connected_components(near_links(classes, max_distance))
    member = classes.join(found, classes["fingerprint"] == found["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("class_id")
    )
    member = cut_lineage(member)
    groups = member.groupBy("class_id").agg(F.min("least_id").alias("component_id"))
    named = member.join(groups, "class_id").select("fingerprint", "class_id", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "class_id", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """The documents without near duplicates: of each group, the row with the
    smallest doc_id stays, with all its columns.

    Where that doc_id, or its absence, is shared by several rows of the group,
    one of them stays.
    """
    found = near_duplicates(docs, shingle=shingle, max_distance=max_distance)
    leads = F.col("doc_id").eqNullSafe(F.col("component_id"))
    first = found.groupBy("doc_id").agg(F.count("*").alias("_rows"), F.max(leads).alias("_leads")).where("_leads")
    first = first.select(F.col("doc_id").alias("_id"), "_rows")
    kept = docs.join(first, docs["doc_id"].eqNullSafe(first["_id"]))
    once = kept.where("_rows = 1").select(*docs.columns)
    # Rows that share the id of a leading row: their text tells which group they are of.
    shared = kept.where("_rows > 1").select(F.struct(*docs.columns).alias("_row"), "_id", "text")
    shared = with_fingerprints(shared, ["_row", "_id"], shingle=shingle).alias("s")
    leading = found.where(leads).select("doc_id", "fingerprint", "class_id").distinct().alias("l")
    match = (F.col("s.fingerprint") == F.col("l.fingerprint")) & F.col("s._id").eqNullSafe(F.col("l.doc_id"))
    again = shared.join(leading, match).dropDuplicates(["class_id"]).select("_row.*")
    return once.unionByName(again)
