"""Named jobs: ``job(spark, table_dir) -> DataFrame`` over a folder that holds
documents, labels, benchmark, embeddings and conversations as Parquet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetry.llm import (
    byte_dedup,
    chat,
    clustering,
    decontaminate,
    mixing,
    pii,
    resampling,
    secrets,
    simhash,
    topk,
    toxicity,
    url_filter,
    word_dedup,
)
from gridmetry.llm.spans import joined
from gridmetry.sources.tables import table_path

#: Wanted shares of all tokens after mixing, by what the labels say of a document.
DOMAIN_TARGETS = {"good": 0.85, "low_quality": 0.14, "toxic": 0.01}

#: Hosts and paths that are allowed or blocked without looking at labels.
URL_RULES = [
    url_filter.Rule("allow", "com"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(table_dir, name))


def _hex_sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def chat_repair(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every conversation rendered as chat text with a legal order of roles."""
    return chat.repair_conversations(_table(spark, table_dir, "conversations"))


def personal_data(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document: counts of personal data by kind and where it stands.

    base_sha256 covers the spans of email, ip, card and phone; spans lists
    those of iban too.
    """
    found = pii.find_personal_data(_table(spark, table_dir, "documents").select("doc_id", "text"))
    return _span_report(found, "pii", ("email", "ip", "card", "phone"))


def secret_scan(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document: counts of credentials by kind and where they stand.

    base_sha256 covers the spans that are secrets on their own; spans lists
    linked keys and endpoints too.
    """
    found = secrets.find_secrets(_table(spark, table_dir, "documents").select("doc_id", "text"))
    return _span_report(found, "secrets", ("assign", "access", "hex"))


def _span_report(found: DataFrame, spans: str, base: tuple[str, ...]) -> DataFrame:
    def of(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    own = F.filter(spans, lambda s: s["kind"].isin(*base))
    return found.select(
        "doc_id", *map(of, base), _hex_sha256(joined(own)).alias("base_sha256"), joined(F.col(spans)).alias("spans")
    )


def repeated_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document: what is left once 200-byte strings that repeat are cut."""
    found = byte_dedup.remove_repeated_passages(_table(spark, table_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_windows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document: what is left once 13-word windows of earlier documents are cut."""
    found = word_dedup.remove_repeated_windows(_table(spark, table_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector, among all
    others, over components in steps of 1/256."""
    vectors = _table(spark, table_dir, "embeddings").select("vec_id", topk.to_integers(F.col("embedding")).alias("vector"))
    found = topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)
    return found.select("query_id", "rank", "vec_id", "score")


def held_out(doc_id: Column) -> Column:
    """Whether a document's labels are kept for evaluation: a third of them."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document: a toxicity score learned from the labels that aren't held out."""
    docs = _table(spark, table_dir, "documents").select("doc_id", "text")
    labels = _table(spark, table_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels), "score")
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)


def near_duplicate_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(_table(spark, table_dir, "documents"), shingle=3, max_distance=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document: words inside benchmark passages, and the items they are from."""
    docs = _table(spark, table_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_contamination(docs, _table(spark, table_dir, "benchmark"))
    return found.select(
        "doc_id",
        "leak.n_words",
        "leak.n_hit",
        F.size("leak.items").cast("bigint").alias("n_items"),
        _hex_sha256(F.array_join("leak.items", ",")).alias("items_sha256"),
        (F.col("leak.n_hit") > 0).alias("contaminated"),
    )


def label_domains(labels: DataFrame) -> DataFrame:
    """Labelled documents by domain: toxic ones, then good and low quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "low_quality")
    return labels.select("doc_id", domain.alias("domain"))


def source_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document: how often to use it, so that domains reach DOMAIN_TARGETS."""
    docs, labels = _table(spark, table_dir, "documents"), _table(spark, table_dir, "labels")
    return mixing.mix_to_targets(docs, label_domains(labels), DOMAIN_TARGETS)


def target_resample(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document: how much it resembles the benchmark, and its rank among
    the quarter of all documents that is drawn by this."""
    docs = _table(spark, table_dir, "documents").select("doc_id", "text")
    found = resampling.resample(docs, _table(spark, table_dir, "benchmark").select("text"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def url_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per page: whether to keep it, by its address.

    The number in an address is that of the document taken from the page, which
    may be labelled: pages of toxic or low-quality documents are bad ones.
    """
    pages = _table(spark, table_dir, "pages").select("page_id", "url")
    number = F.regexp_extract("url", "://[^?#]*/([0-9]{1,18})", 1)
    numbered = pages.select("url", number.try_cast("bigint").alias("doc_id"))
    good = F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality")).alias("good")
    labelled = numbered.join(_table(spark, table_dir, "labels"), "doc_id").select("url", good)
    return url_filter.judge_urls(pages, labelled, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def vector_clusters(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per vector: its cluster among 40, over components in steps of 1/256."""
    vectors = _table(spark, table_dir, "embeddings").select("vec_id", topk.to_integers(F.col("embedding")).alias("vector"))
    found = clustering.cluster_vectors(vectors)
    centre = _hex_sha256(F.array_join(F.col("centroid").cast("array<string>"), ",")).alias("centroid_sha256")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", centre)
