"""Exact top-k search by inner product: columnar branch and bound."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridmetry.llm.stored import Stored

#: Queries sent to the tasks at a time.
QUERY_BLOCK = 4096
#: Dimensions accumulated between two rounds of pruning.
DIMENSIONS = 16
#: Candidates scored at a time.
CANDIDATES = 16384

FOUND = "query_no bigint, query_id bigint, vec_id bigint, score bigint, own boolean"


def to_integers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component, or null for a vector that is null,
    empty, or holds a null or non-finite component."""
    x = vector.cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return F.when(finite & (F.size(x) > 0), F.transform(x, lambda v: F.floor(v * scale).cast("bigint")))


def _rest(columns: np.ndarray) -> np.ndarray:
    """Norm of each vector's components from each block of dimensions on."""
    squares = np.add.reduceat(columns * columns, np.arange(0, len(columns), DIMENSIONS), axis=0)
    return np.sqrt(np.vstack([np.cumsum(squares[::-1], axis=0)[::-1], np.zeros((1, columns.shape[1]))]))


def _search(query: np.ndarray, columns: np.ndarray, rest: np.ndarray, query_rest: np.ndarray, least: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Candidates that may be among the k best and reach ``least``, with their scores.

    ``columns`` holds one dimension of all candidates per row.  After each
    block of dimensions the norms of what remains bound every final score from
    both sides; candidates below the k-th best lower bound are compacted away.
    """
    alive = np.arange(columns.shape[1])
    score = np.zeros(len(alive))
    for b, at in enumerate(range(0, len(columns), DIMENSIONS)):
        rows = columns[at : at + DIMENSIONS]
        score += query[at : at + DIMENSIONS] @ (rows if len(alive) == rows.shape[1] else rows[:, alive])
        slack = rest[b + 1, alive] * query_rest[b + 1] * (1 + 1e-9) + 1e-6
        if len(alive) > k:
            worst = score - slack
            least = max(least, np.partition(worst, len(worst) - k)[len(worst) - k])
        stay = score + slack >= least
        if stay.sum() < 0.7 * len(alive) or at + DIMENSIONS >= len(columns):
            alive, score = alive[stay], score[stay]
    return alive, np.rint(score).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k candidates with the highest inner product for each query.

    Both frames hold vec_id and ``vector``, an array of integers; rows where
    either is null take no part, and only vectors of one length are compared.
    Returns (query_no, query_id, rank, vec_id, score), ties to the smaller
    vec_id.  A query's own row, one with its vec_id and vector, is no candidate
    of it; further copies of that row are.  Repeated queries have results each,
    told apart by query_no.

    Queries go to the tasks in blocks of QUERY_BLOCK, one after the other, so the
    driver and the tasks hold one block at a time.  Each task keeps k rows per
    query, so what is shuffled doesn't grow with the candidates' number.
    """
    spark = vectors.sparkSession
    wanted = vectors.where("vec_id is not null and vector is not null").select("vec_id", "vector")
    found = spark.createDataFrame([], FOUND)
    asked = queries.where("vec_id is not null and vector is not null").select("vec_id", "vector")
    rows = asked.coalesce(1 + asked.count() // QUERY_BLOCK).toLocalIterator()
    block: list[tuple[int, int, list[int]]] = []
    parts = []
    for n, (vec_id, vector) in enumerate(rows):
        block.append((n, vec_id, vector))
        if len(block) == QUERY_BLOCK:
            parts.append(_scan_block(wanted, block, k))
            block = []
    if block:
        parts.append(_scan_block(wanted, block, k))
    for part in parts:
        found = found.unionByName(part)
    order = Window.partitionBy("query_no").orderBy(F.desc("score"), "vec_id", F.desc("own"))
    nth = F.row_number().over(order)
    own_at = F.min(F.when(F.col("own"), F.col("n"))).over(Window.partitionBy("query_no"))
    ranked = found.withColumn("n", nth).where(F.col("n") <= k + 1).withColumn("own_at", own_at)
    others = ranked.where("own_at is null or n <> own_at")
    rank = F.col("n") - F.when(F.col("n") > F.col("own_at"), 1).otherwise(0)
    return others.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select("query_no", "query_id", "rank", "vec_id", "score")


def _scan_block(vectors: DataFrame, block: list[tuple[int, int, list[int]]], k: int) -> DataFrame:
    """The k + 1 best of each partition for each query, its own row included, as a stored table."""
    shared = vectors.sparkSession.sparkContext.broadcast(
        [(n, vec_id, np.asarray(vector, np.float64)) for n, vec_id, vector in block]
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [(n, i, q, _rest(q[:, None])[:, 0]) for n, i, q in shared.value]
        best = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)) for _ in queries]
        for b in batches:
            lists = b.column(1)
            lengths = np.asarray(lists.value_lengths())
            flat = lists.flatten().to_numpy().astype(np.float64)
            starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            every_id = b.column(0).to_numpy()
            for length in np.unique(lengths):
                of = np.flatnonzero(lengths == length)
                for at in range(0, len(of), CANDIDATES):
                    part = of[at : at + CANDIDATES]
                    columns = np.ascontiguousarray(flat[starts[part][:, None] + np.arange(length)].T)
                    rest, ids = _rest(columns), every_id[part]
                    for j, (_, query_id, q, query_rest) in enumerate(queries):
                        if len(q) != length:
                            continue
                        scores, vec_ids, own = best[j]
                        least = float(scores.min()) if len(scores) > k else -np.inf
                        alive, got = _search(q, columns, rest, query_rest, least, k + 1)
                        same = (ids[alive] == query_id) & (columns[:, alive] == q[:, None]).all(0)
                        scores, vec_ids, own = (np.concatenate(x) for x in ((scores, got), (vec_ids, ids[alive]), (own, same)))
                        keep = _best(scores, vec_ids, k + 1)
                        best[j] = scores[keep], vec_ids[keep], own[keep]
        size = [len(x[0]) for x in best]
        columns = [
            np.repeat(np.array([q[0] for q in queries], np.int64), size),
            np.repeat(np.array([q[1] for q in queries], np.int64), size),
            np.concatenate([x[1] for x in best]),
            np.concatenate([x[0] for x in best]),
            np.concatenate([x[2] for x in best]),
        ]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_no", "query_id", "vec_id", "score", "own"])

    found = Stored(vectors.mapInArrow(scan, FOUND), "nearest-vectors").frame
    shared.destroy()
    return found
