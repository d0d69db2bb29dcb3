"""Toxicity scores of documents, read through the disguises of their words."""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmetry.llm.deobfuscate import Decoder, count_trigrams
from gridmetry.session import cut_lineage

#: Labelled documents of each class that the model is fitted on, at most.
SAMPLE = 10_000
#: Word beginnings that count as features, in characters, besides whole words.
STEMS = range(4, 9)
#: Toxic training documents that must hold a feature.
LEAST_DOCUMENTS = 3
#: The words that decide a document's score.
DECISIVE = 3
THRESHOLD = 0.7


def features(word: str) -> list[str]:
    """A word and its beginnings, which are marked by a star."""
    return [word, *(word[:n] + "*" for n in STEMS if n <= len(word))]


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of features, how scores become probabilities, and the decoder's counts."""

    evidence: dict[str, float]
    slope: float
    offset: float
    trigrams: np.ndarray

    def scorer(self) -> _Scorer:
        return _Scorer(self)


class _Scorer:
    def __init__(self, model: ToxicityModel) -> None:
        self.model, self.decoder = model, Decoder(model.trigrams)
        self.heads = {f.rstrip("*")[: STEMS[0]] for f in model.evidence}

    def decisive(self, text: str | None) -> list[tuple[float, str]]:
        """The words with most evidence: (evidence, feature), best first."""
        found = {}
        for w in self.decoder.words(text):
            if w[: STEMS[0]] in self.heads:
                e, f = max((self.model.evidence.get(f, 0.0), f) for f in features(w))
                if e > 0:
                    found[w] = (e, f)
        return heapq.nlargest(DECISIVE, found.values())

    def raw(self, text: str | None) -> float:
        return sum(e for e, _ in self.decisive(text))

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.model.slope * self.raw(text) + self.model.offset))))


def _known(labels: DataFrame) -> DataFrame:
    """One label for each document that has any: (doc_id, toxic)."""
    return labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def _sample(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Up to SAMPLE labelled texts of each class, copies once: (toxic, text)."""
    by_hash = [known.where(f"toxic = {t}").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for t in (0, 1)]
    chosen = cut_lineage(by_hash[0].unionByName(by_hash[1]))
    texts = docs.join(F.broadcast(chosen), "doc_id").select("toxic", F.coalesce("text", F.lit("")).alias("text"))
    return cut_lineage(texts.groupBy("text").agg(F.max("toxic").alias("toxic")).select("toxic", "text"))


def _evidence(counts: DataFrame, sizes: dict[int, int]) -> dict[str, float]:
    """Smoothed log-odds of features that favour toxic texts; the sample bounds their number."""
    toxic, clean = sizes.get(1, 0) + 1, sizes.get(0, 0) + 1
    odds = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean)
    kept = counts.where(F.col("toxic") >= LEAST_DOCUMENTS).withColumn("odds", odds).where("odds > 2")
    return {f: e for f, e in kept.select("feature", "odds").collect()}


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) which words mark toxic documents.

    Character statistics come from all texts of ``docs``; words from up to
    SAMPLE labelled documents of each class, chosen by a hash of doc_id.  A
    first count finds the features that favour toxic texts.  In a second one,
    every toxic text votes for its most telling words only, which removes the
    neutral words that copies of a toxic text share.  Scores are calibrated to
    the classes' shares of all labels, whatever their shares of the sample, so
    they mean the same for corpora of every size.  Without labelled texts of
    both classes, every document scores the share of toxic texts among them.
    """
    trigrams = count_trigrams(docs)
    known = _known(labels)
    labelled = {t: n for t, n in known.groupBy("toxic").count().collect()}
    sample = _sample(docs.select("doc_id", "text"), known)
    sizes = {t: n for t, n in sample.groupBy("toxic").count().collect()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder, seen = Decoder(trigrams), (Counter(), Counter())
        for b in batches:
            for toxic, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                seen[toxic].update({f for w in decoder.words(text) for f in features(w)})
            if len(seen[0]) + len(seen[1]) > 400_000:
                yield _counted(*seen)
                seen = (Counter(), Counter())
        yield _counted(*seen)

    counted = sample.mapInArrow(count, "feature string, clean bigint, toxic bigint")
    counted = counted.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    evidence = _evidence(counted, sizes)
    first = ToxicityModel(evidence, 1.0, 0.0, trigrams)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, votes = first.scorer(), Counter()
        for b in batches:
            for text in b.column(0):
                votes.update(f for _, f in scorer.decisive(text.as_py()))
        yield pa.RecordBatch.from_arrays([pa.array(list(votes), pa.string()), pa.array(list(votes.values()), pa.int64())], ["feature", "n"])

    votes = sample.where("toxic = 1").select("text").mapInArrow(vote, "feature string, n bigint").groupBy("feature").agg(F.sum("n"))
    kept = {f: evidence[f] for f, n in votes.collect() if n >= LEAST_DOCUMENTS}
    second = ToxicityModel(kept, 1.0, 0.0, trigrams)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = second.scorer()
        for b in batches:
            raw = pa.array([scorer.raw(t.as_py()) for t in b.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([b.column(0), raw], ["toxic", "raw"])

    scored = np.array(sample.mapInArrow(score, "toxic int, raw double").collect(), float).reshape(-1, 2)
    slope, offset = _calibrate(scored[:, 1], scored[:, 0], labelled.get(1, 0) / max(1, sum(labelled.values())))
    return ToxicityModel(kept, slope, offset, trigrams)


def _counted(clean: Counter, toxic: Counter) -> pa.RecordBatch:
    names = list(clean.keys() | toxic.keys())
    columns = [pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in (clean, toxic))]
    return pa.RecordBatch.from_arrays(columns, ["feature", "clean", "toxic"])


def _calibrate(raw: np.ndarray, toxic: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and offset of a logistic curve, with a weak pull towards 0.

    Both classes are weighted so that toxic texts count as ``share`` of all.
    """
    n, n_toxic = len(toxic), toxic.sum()
    if not 0 < n_toxic < n:
        share = (n_toxic + 0.5) / (n + 1)
        return 0.0, math.log(share / (1 - share))
    weight = np.where(toxic == 1, share * n / n_toxic, (1 - share) * n / (n - n_toxic))
    x = np.column_stack([raw, np.ones(n)])
    w = np.array([0.0, math.log(share / (1 - share))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weight * (p - toxic)) + 0.01 * w
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), gradient)
        w -= step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, into: str = "toxicity") -> DataFrame:
    """Add column ``into``: how likely each whole text is toxic, from 0 to 1.

    A null text counts as an empty one, which has a score too.  Every row
    stays, with its other columns.
    """
    kept = [c for c in docs.columns if c != into]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value.scorer()
        for b in batches:
            scores = pa.array([scorer.score(t.as_py()) for t in b.column(b.num_columns - 1)], pa.float64())
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], scores], [*b.schema.names[:-1], into])

    schema = T.StructType([*docs.select(*kept).schema.fields, T.StructField(into, T.DoubleType())])
    return docs.select(*kept, F.col("text").alias("_scored")).mapInArrow(scan, schema)
