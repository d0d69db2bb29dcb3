"""Mix documents so that their domains reach target token totals.

A document is rarely of one domain only.  A classifier fitted on a labelled
table gives each document a posterior over domains, and its tokens count
towards every domain in that proportion.  Projected gradient descent then
finds a nonnegative rate for each document, such that the expected token
totals meet the targets with little change to how often each one is used.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetry.session import cut_lineage

log = logging.getLogger(__name__)

#: Labelled documents of each domain that the classifier is fitted on, at most.
SAMPLE = 4_000
#: Buckets that words are hashed into.
BUCKETS = 1 << 14
#: The fit ends when no domain's total is further from its target than this share of all tokens, or after so many steps.
TOLERANCE, STEPS = 1e-6, 60
#: It also ends once a step brings the totals closer by no more than this share of what is missing.
STALLED = 1e-3
#: Steps after which the rates are stored, which bounds the length of an expression.
STORED_EVERY = 12


def _words(text: str) -> Column:
    return F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[ \t-\r]+")


class DomainModel:
    """Posteriors over ``domains``, learned from labelled (doc_id, domain) rows.

    A multinomial logistic regression on hashed word presence is fitted on up
    to SAMPLE documents of each domain, chosen by a hash of their id.  They are
    weighted by the domains' shares of all labelled documents, so that the
    posteriors of many documents add up to their labels.  With fewer than two
    domains, every posterior is the domains' share, or even without labels.
    """

    def __init__(self, docs: DataFrame, labelled: DataFrame, domains: list[str]) -> None:
        self.size = len(domains)
        self.hashed = HashingTF(inputCol="_words", outputCol="_features", numFeatures=BUCKETS, binary=True)
        number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
        named = labelled.where(F.col("doc_id").isNotNull() & F.col("domain").isin(domains))
        known = named.groupBy("doc_id").agg(F.min(number).cast("double").alias("_class"))
        known = cut_lineage(known.join(docs.select("doc_id"), "doc_id", "left_semi"))
        labels = dict(known.groupBy("_class").count().collect())
        chosen = known.where("false")
        for k in range(self.size):
            chosen = chosen.unionByName(known.where(F.col("_class") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
        sample = docs.select("doc_id", "text").join(F.broadcast(cut_lineage(chosen)), "doc_id")
        sample = self.hashed.transform(sample.select("_class", _words("text").alias("_words")))
        sample = cut_lineage(sample.select("_class", "_features"))
        sizes = dict(sample.groupBy("_class").count().collect())
        total = sum(labels.values())
        self.even = [labels.get(float(k), 0) / total if total else 1 / self.size for k in range(self.size)]
        self.classifier = None
        if len(sizes) > 1:
            shares = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, labels[k] / n)])
            self.classifier = LogisticRegression(
                featuresCol="_features", labelCol="_class", weightCol="_weight", probabilityCol="_probability",
                predictionCol="_prediction", rawPredictionCol="_raw", family="multinomial",
                maxIter=50, regParam=0.002, standardization=False,
            ).fit(sample.withColumn("_weight", F.element_at(shares, F.col("_class"))))

    def add_posteriors(self, docs: DataFrame) -> DataFrame:
        """Add ``tokens``, the words between white space, and ``posterior``, an
        array of probabilities in the order of the domains."""
        columns = [c for c in docs.columns if c not in ("tokens", "posterior")]
        words = docs.select(*columns, _words("text").alias("_words"))
        tokens = F.size(F.array_remove("_words", "")).cast("bigint").alias("tokens")
        if self.classifier is None:
            return words.select(*columns, tokens, F.array(*map(F.lit, self.even)).alias("posterior"))
        scored = self.classifier.transform(self.hashed.transform(words))
        # The classifier knows domains up to the last one that has labels.
        padded = F.concat(vector_to_array("_probability"), F.array_repeat(F.lit(0.0), self.size))
        return scored.select(*columns, tokens, F.slice(padded, 1, self.size).alias("posterior"))


def fit_steps(members: DataFrame, targets: list[float]) -> list[list[float]]:
    """Gradient steps that turn rates of 1 into rates that meet ``targets``.

    ``targets`` gives each domain's wanted share of all tokens; ``members``
    holds tokens and posterior.  The rates solve least squares for the domains'
    expected token totals.  Each step sums a few numbers per domain over all
    rows, then moves every rate against the weighted remainder and cuts it off
    at 0 (see :func:`rate`).  The weights are the inverse second moments of the
    domains over the rows that still have a rate, so a few steps suffice; steps
    shorten when the remainder grows.  Where no rates meet the targets, the
    nearest totals are approached and a warning says how far off they are.
    """
    domains = range(len(targets))
    total = members.agg(F.sum("tokens")).first()[0] or 0
    if not total:
        return []
    share = [(F.col("tokens") * F.col("posterior")[k] / total).alias(f"s{k}") for k in domains]
    rows = members.select(*share, F.lit(1.0).alias("rate"))
    pairs = [(i, j) for i in domains for j in domains]
    steps: list[list[float]] = []
    now, length, before = F.col("rate"), 1.0, np.inf
    while True:
        used = F.when(now > 0, 1.0).otherwise(0.0)
        sums = rows.withColumn("now", now).withColumn("used", used).agg(
            *[F.sum(F.col("now") * F.col(f"s{k}")) for k in domains],
            *[F.sum(F.col("used") * F.col(f"s{i}") * F.col(f"s{j}")) for i, j in pairs],
        )
        sums = np.array(sums.first(), float)
        remainder, moments = sums[: len(targets)] - targets, sums[len(targets) :].reshape(len(targets), -1)
        off = np.abs(remainder).max()
        if off <= TOLERANCE:
            return steps
        if len(steps) == STEPS or abs(before - off) <= STALLED * off or not moments.any():
            log.warning("a domain's share of all tokens is %.3g off its target after %d steps", off, len(steps))
            return steps
        length, before = (length / 2 if off > before else min(1.0, 2 * length)), off
        pull = (length * np.linalg.solve(moments + np.eye(len(targets)) * np.trace(moments) * 1e-9, remainder)).tolist()
        steps.append([p / total for p in pull])
        now = F.greatest(F.lit(0.0), now - sum((F.col(f"s{k}") * pull[k] for k in domains), F.lit(0.0)))
        if len(steps) % STORED_EVERY == 0:
            rows, now = cut_lineage(rows.withColumn("rate", now)), F.col("rate")


def rate(steps: list[list[float]]) -> Column:
    """The rate of a row with ``tokens`` and ``posterior`` after all steps."""
    path = F.array(*[F.array(*map(F.lit, s)) for s in steps]).cast("array<array<double>>")

    def of(member: Column) -> Column:
        def move(now: Column, pull: Column) -> Column:
            push = F.aggregate(F.zip_with(member["posterior"], pull, lambda p, x: p * x), F.lit(0.0), lambda a, b: a + b)
            return F.greatest(F.lit(0.0), now - push * member["tokens"])

        return F.aggregate(path, F.lit(1.0), move)

    # As the argument of a function, a posterior is worked out once, not once a step.
    return F.transform(F.array(F.struct("tokens", "posterior")), of)[0]


def _with_rates(members: DataFrame, steps: list[list[float]]) -> DataFrame:
    """Add ``rate`` and ``copies``, which realises it in whole numbers: its
    integer part, and one more for the fraction of documents, by a hash of
    doc_id, that its remainder asks for."""
    draw = F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    rated = members.withColumn("rate", rate(steps))
    whole = F.floor("rate")
    return rated.withColumn("copies", whole + F.when(draw < F.col("rate") - whole, 1).otherwise(0))


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """One row per document: doc_id, tokens, posterior (in the order of
    ``targets``), rate and copies.

    ``targets`` maps domains to their wanted shares of all tokens.  Null texts
    have no tokens and rate 1.  Rows with repeated or null ids each have a rate.
    """
    model = DomainModel(docs, labelled, list(targets))
    members = cut_lineage(model.add_posteriors(docs.select("doc_id", "text")).drop("text"))
    return _with_rates(members, fit_steps(members, list(targets.values())))


def add_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``docs`` with the columns rate and copies of :func:`mix_to_targets`."""
    model = DomainModel(docs, labelled, list(targets))
    members = cut_lineage(model.add_posteriors(docs.select("text")).drop("text"))
    columns = [c for c in docs.columns if c not in ("rate", "copies")]
    # Posteriors are worked out again instead of joined: ids may repeat, and texts needn't be shuffled.
    rated = _with_rates(model.add_posteriors(docs.select(*columns)), fit_steps(members, list(targets.values())))
    return rated.select(*columns, "rate", "copies")
