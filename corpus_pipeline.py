"""From raw documents to a weighted training corpus, in five stages.

Each stage takes (spark, docs, table_dir) and returns a DataFrame; ``run``
writes it as Parquet and reads it back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetry.llm import decontaminate, jobs, mixing, secrets, simhash, toxicity
from gridmetry.session import remove_made_folder, work_dir
from gridmetry.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Leave out documents that score as toxic, by a model fitted on the labels."""
    labels = spark.read.parquet(table_path(table_dir, "labels"))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels), "_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.THRESHOLD).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs, shingle=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(table_path(table_dir, "benchmark"))
    return decontaminate.find_contamination(docs, benchmark, into="_leak").where("_leak.n_hit = 0").drop("_leak")


def redact_secrets(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; n_chars follows."""
    clean = secrets.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else clean


def weigh(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Add to each document the rate and number of copies it is used with.

    Toxic documents are gone by now, so the other domains share all tokens.
    """
    domains = jobs.label_domains(spark.read.parquet(table_path(table_dir, "labels")))
    targets = {d: share for d, share in jobs.DOMAIN_TARGETS.items() if d != "toxic"}
    return mixing.add_rates(docs, domains, {d: share / sum(targets.values()) for d, share in targets.items()})


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("mixing", weigh),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to the documents; the result has their columns, rate and copies.

    A stage's output goes once the next stage has written its own.
    """
    docs, done = spark.read.parquet(table_path(table_dir, "documents")), None
    for name, stage in STAGES:
        path = work_dir(spark, f"corpus-{name}")
        stage(spark, docs, table_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if done:
            remove_made_folder(spark, done)
        done = path
    return docs
