"""Readings ingestion: read, resolve versions, validate, land.

1. Read the raw files with the fixed ten-column schema; a missing or
   mistyped column stops the run.
2. Keep the latest version of each reading (one meter, one hour).
3. Latest versions with a null measured field or an unknown fault flag go to
   the *invalid* set with a reason; the rest are *landed* as Parquet
   partitioned by date, replacing the previous copy.
4. Landed rows flagged faulty are also written to the *quarantine* table.

Superseded versions and gateway repeats appear in no output.

One shuffle does all the work: rows are range-partitioned by
``(date, meter_id)``, which both groups every reading's versions for the
de-duplication window (keyed by date, meter and hour) and leaves each task
with a contiguous span of dates, so the write needs no second shuffle and each
task writes few files.  Resolved rows are written once, into folders by status
and date; the landed table is one of them, and the small invalid and
quarantine tables are taken from what was written.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetry.operators.quality import invalid_reason, quarantine_readings
from gridmetry.operators.versions import latest_versions
from gridmetry.functions import calendar as cal
from gridmetry.schema import READING_COLUMNS, READINGS_SCHEMA
from gridmetry.session import path_exists
from gridmetry.sources.sinks import LANDED_SCHEMA, read_landed, write_table
from gridmetry.sources.tables import check_schema

log = logging.getLogger(__name__)


@dataclass
class IngestResult:
    landed_path: str
    quarantine_path: str
    invalid_path: str
    total_rows: int
    faulty_rows: int
    invalid_rows: int


def read_raw_readings(spark: SparkSession, source: str | list[str], format: str = "parquet") -> DataFrame:
    """Raw readings files with the ten-column schema (checked)."""
    paths = [source] if isinstance(source, str) else list(source)
    if format == "parquet":
        raw = spark.read.parquet(*paths)
    else:
        from gridmetry.sources.csv_readings import read_readings

        raw = read_readings(spark, paths, format=format, schema=READINGS_SCHEMA)
    return check_schema(raw, READINGS_SCHEMA, "readings")


def resolve_by_date(raw: DataFrame) -> DataFrame:
    """Latest version of each reading, with ``date``, range-partitioned by
    (date, meter_id)."""
    dated = raw.withColumn("date", cal.date_of("timestamp")).repartitionByRange("date", "meter_id")
    return latest_versions(dated, key=["date", "meter_id", "timestamp"]).select(*READING_COLUMNS, "date")


def ingest_readings(raw: DataFrame, out_dir: str) -> IngestResult:
    """Resolve, validate and land ``raw`` under ``out_dir``.

    Writes ``resolved/status=landed`` (partitioned by date), ``quarantine`` and
    ``invalid`` (with a reason), and logs their row counts.
    """
    spark = raw.sparkSession
    resolved_path = os.path.join(out_dir, "resolved")
    landed_path = os.path.join(resolved_path, "status=landed")
    quarantine_path = os.path.join(out_dir, "quarantine")
    invalid_path = os.path.join(out_dir, "invalid")

    latest = resolve_by_date(raw).withColumn("reason", invalid_reason())
    latest = latest.withColumn("status", F.when(F.col("reason") == "", "landed").otherwise("invalid"))
    write_table(latest, resolved_path, ["status", "date"])
    if not path_exists(spark, landed_path):
        write_table(spark.createDataFrame([], LANDED_SCHEMA), landed_path, ["date"])

    resolved = spark.read.schema(latest.schema).parquet(resolved_path)
    write_table(resolved.where("status = 'invalid'").select(*READING_COLUMNS, "reason"), invalid_path)
    write_table(quarantine_readings(read_landed(spark, landed_path)).select(*READING_COLUMNS), quarantine_path)
    total, faulty, invalid = raw.count(), *(spark.read.parquet(p).count() for p in (quarantine_path, invalid_path))
    log.info("readings ingest: total=%d faulty=%d invalid=%d", total, faulty, invalid)
    return IngestResult(landed_path, quarantine_path, invalid_path, total, faulty, invalid)


def readings_ingest(spark: SparkSession, source: str | list[str], out_dir: str, format: str = "parquet") -> IngestResult:
    """Read raw readings from ``source`` and land them under ``out_dir``."""
    return ingest_readings(read_raw_readings(spark, source, format), out_dir)
