"""Importance resampling: draw documents that resemble a target corpus.

Texts are split into words by an untrained pre-tokeniser.  Runs of words are
hashed into buckets, and a bucket's gain is how much more frequent it is in the
target than in the documents.  Adding random noise of the Gumbel distribution to
the documents' mean gains and taking the highest sums draws without replacement,
in proportion to how likely a document is under the target.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Regex, pre_tokenizers

from gridmetry.llm.stored import Stored

#: Whatever stands between words: ASCII characters but for digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Characters of text that are split at a time; longer ones take more time a word.
PIECE = 1 << 14

Word = tuple[str, tuple[int, int]]


def split_words(text: str, piece: int = PIECE) -> Iterator[list[Word]]:
    """Words of the text, A-Z lower-cased, with their offsets, in lists of
    bounded size.  A word that reaches the end of a piece is split anew with
    the next one."""
    split = pre_tokenizers.Split(Regex(SEPARATORS), "removed")
    text = text.encode().lower().decode()
    at, size = 0, piece
    while at < len(text):
        found = split.pre_tokenize_str(text[at : at + size])
        step = size
        if at + size < len(text) and found and found[-1][1][1] == size:
            step = found.pop()[1][0]
        yield [(word, (at + start, at + end)) for word, (start, end) in found] if at else found
        at, size = at + step, (piece if step else 2 * size)


def hash_runs(pieces: Iterator[list[Word]], longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to ``longest`` words.

    A run is the slice between the start of its first and the end of its last
    word in the words joined by single spaces.
    """
    n, carried, hashes = 0, [], []
    for found in pieces:
        words = carried + [word.encode() for word, _ in found]
        line, sizes = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes + 1) - 1
        starts, ends = (ends - sizes).tolist(), ends.tolist()
        hashes.append(list(map(crc32, words[len(carried) :])))
        for run in range(2, longest + 1):
            last = max(len(carried), run - 1)
            hashes.append(list(map(crc32, map(line.__getitem__, map(slice, starts[last - run + 1 :], ends[last:])))))
        n += len(found)
        carried = words[-(longest - 1) :] if longest > 1 else []
    flat = np.concatenate([np.asarray(h, np.uint32) for h in hashes]) if hashes else np.empty(0, np.uint32)
    return n, (flat % buckets).astype(np.min_scalar_type(buckets - 1))


def _hashed(texts: DataFrame, key: str, text: str, longest: int, buckets: int) -> DataFrame:
    """Key, number of words and packed buckets of each text."""
    rows = texts.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [hash_runs(split_words(t.as_py()), longest, buckets) for t in b.column("text")]
            words = pa.array([n for n, _ in found], pa.int64())
            runs = pa.array([h.tobytes() for _, h in found], pa.binary())
            yield pa.RecordBatch.from_arrays([b.column("key"), words, runs], ["key", "n_words", "runs"])

    return rows.mapInArrow(scan, f"key {rows.schema['key'].dataType.simpleString()}, n_words bigint, runs binary")


def _histogram(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts; one number per bucket reaches the driver."""
    kind = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for b in batches:
            for runs in b.column(0):
                total += np.bincount(np.frombuffer(runs.as_buffer(), kind), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    counts = hashed.select("runs").mapInArrow(count, "bucket bigint, n bigint")
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket: 1000 times the logarithm of how much more frequent it is in
    the target, rounded down; every bucket counts once more than seen."""
    buckets = len(corpus)
    s_all, t_all = float(corpus.sum() + buckets), float(target.sum() + buckets)
    return np.array(
        [math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64
    )


def _weighed(hashed: DataFrame, gain: np.ndarray) -> DataFrame:
    """Number of runs and their mean gain, rounded down, for each text."""
    kind = np.min_scalar_type(len(gain) - 1)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [gain[np.frombuffer(runs.as_buffer(), kind)] for runs in b.column("runs")]
            size = pa.array([len(g) for g in found], pa.int64())
            mean = pa.array([int(g.sum()) // max(1, len(g)) for g in found], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column("key"), b.column("n_words"), size, mean], ["key", "n_words", "n_features", "weight"])

    key = hashed.schema["key"].dataType.simpleString()
    return hashed.mapInArrow(weigh, f"key {key}, n_words bigint, n_features bigint, weight bigint")


def _noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths from a hash of the key: the same at every run."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")).cast("binary"), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    least_words: int = 20,
    seed: int = 7,
    longest: int = 2,
    buckets: int = 10_000,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents, those likeliest under the target first.

    Returns for every row of ``docs``: the key, n_words, n_features, weight
    (mean gain), score (weight and noise) and rank among the drawn, from 1;
    null if not drawn.  Only documents of ``least_words`` words or more can be
    drawn, and ties go to the smaller key.  A null or empty text has no words and weight 0.
    A row without key has no score and is not drawn; rows that repeat a key are
    drawn each by itself.  ``target`` needs the column ``text``; other columns
    of both are ignored.

    Every text is split once.  Buckets are counted over all of them; the driver
    sees one number per bucket and one per different score, of which there are
    some ten thousand however many documents there are.
    """
    spark = docs.sparkSession
    hashed = Stored(_hashed(docs, key, text, longest, buckets), "word-runs")
    wanted = _hashed(target.withColumn("_none", F.lit(None).cast("bigint")), "_none", text, longest, buckets)
    gain = gains(_histogram(hashed.frame, buckets), _histogram(wanted, buckets))
    score = F.col("weight") + _noise(F.col("key"), seed)
    weighed = Stored(_weighed(hashed.frame, gain).withColumn("score", score), "weighed-texts").frame
    hashed.drop()

    may = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    per_score = sorted(weighed.where(may).groupBy("score").count().collect(), reverse=True)
    drawn = percent * sum(n for _, n in per_score) // 100
    before = list(accumulate((n for _, n in per_score), initial=0))
    starts = [(score, n) for (score, _), n in zip(per_score, before) if n < drawn]
    lowest = starts[-1][0] if starts else 2**62

    in_reach = may & (F.col("score") >= lowest)
    place = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("key"))
    first = spark.createDataFrame(starts, "score bigint, before bigint")
    ranked = weighed.where(in_reach).join(F.broadcast(first), "score").withColumn("rank", F.when(place <= drawn, place).cast("bigint"))
    others = weighed.where(~F.coalesce(in_reach, F.lit(False))).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.drop("before").unionByName(others).select(F.col("key").alias(key), "n_words", "n_features", "weight", "score", "rank")
