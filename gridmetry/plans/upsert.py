"""Merge a batch of readings into a landed, date-partitioned table by key.

Only the date partitions the batch touches are read and rewritten (dynamic
partition overwrite): its dates, which the calendar bounds, become a filter on
the partition column.  Range-partitioning by (date, meter_id) groups each
reading's versions and leaves every task a contiguous span of dates, so the
merge takes one shuffle and writes few files per date.  The merged rows are
staged first, because the job replaces the very folders it reads; the staging
folder goes when they are in place.  Merging is idempotent: applying the same
batch again leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetry.functions import calendar as cal
from gridmetry.operators.versions import latest_versions
from gridmetry.schema import READING_COLUMNS
from gridmetry.session import remove_made_folder, work_dir
from gridmetry.sources.sinks import LANDED_SCHEMA, read_landed


def upsert_into_landed(spark: SparkSession, table_path: str, batch: DataFrame) -> None:
    """Upsert ``batch`` (ten reading columns) into the table at ``table_path``."""
    batch = batch.select(*READING_COLUMNS).withColumn("date", cal.date_of("timestamp"))
    dates = [r.date for r in batch.select("date").distinct().collect()]
    # Readings without a timestamp have no date; they share a folder of their own.
    current = read_landed(spark, table_path).where(cal.is_among("date", dates))
    both = current.select(*batch.columns).unionByName(batch).repartitionByRange("date", "meter_id")
    merged = latest_versions(both, key=["date", "meter_id", "timestamp"])
    staged = work_dir(spark, "upsert")
    merged.select(*LANDED_SCHEMA.names).write.parquet(staged)
    (
        spark.read.schema(LANDED_SCHEMA)
        .parquet(staged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(table_path)
    )
    remove_made_folder(spark, staged)


def landed_readings(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed table's ten reading columns."""
    return read_landed(spark, table_path).select(*READING_COLUMNS)


def rows_received_before(readings: DataFrame, cutoff: str) -> DataFrame:
    """Rows that had arrived before ``cutoff`` (a timestamp literal)."""
    return readings.filter(F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz"))
