"""Readings tables that a stream keeps up to date.

A micro-batch appends its rows to the folder ``versions`` and nothing is
rewritten: ``landed`` is the latest version of each reading, taken when it is
read.  The smaller tables, ``invalid``, ``quarantine`` and the chosen reports,
get new rows for the dates that the batch touches, worked out from those dates'
latest versions; a reader takes each date from the newest batch that touched it.
All of it is ordinary batch code on built-in operators, so a stream and a batch
run give the same rows.  Late and corrected readings need no watermark.

Every batch has folders of its own, which a replay replaces.  The list of dates
is written last and makes the batch count, so nothing is lost or counted twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetry.functions import calendar as cal
from gridmetry.operators import reports
from gridmetry.operators.quality import invalid_reason
from gridmetry.operators.versions import latest_versions
from gridmetry.schema import FLAG_FAULTY, FLAG_GOOD, READING_COLUMNS
from gridmetry.session import path_exists
from gridmetry.sources.sinks import LANDED_SCHEMA

READING_AND_DATE = ["date", "meter_id", "timestamp"]


class Table(NamedTuple):
    """Which latest versions a table is made from, and how."""

    where: Column
    build: Callable[[DataFrame], DataFrame]


def fault_counts(faulty: DataFrame) -> DataFrame:
    """Faulty readings per meter and date."""
    return faulty.groupBy("meter_id", "date").agg(F.count(F.lit(1)).alias("faulty_rows"))


def reading_tables() -> dict[str, Table]:
    """The tables that every stream keeps besides ``landed``."""
    valid = F.col("reason") == ""
    return {
        "invalid": Table(~valid, lambda rows: rows),
        "quarantine": Table(valid & (F.col("fault_flag") == FLAG_FAULTY), lambda rows: rows.drop("reason")),
    }


def report_tables() -> dict[str, Table]:
    """The reports that a stream can keep besides; each has a ``date`` column."""
    clean = F.col("fault_flag") == FLAG_GOOD
    return {
        "hourly_grid_load": Table(clean, reports.hourly_grid_load),
        "daily_region_summary": Table(clean, reports.daily_region_summary),
        "fault_counts": Table(F.col("fault_flag") == FLAG_FAULTY, fault_counts),
    }


def _with_reason(rows: DataFrame) -> DataFrame:
    return rows.withColumn("reason", invalid_reason()).select(*LANDED_SCHEMA.names, "reason")


def _batches(spark: SparkSession, root: str, name: str, columns: str) -> DataFrame:
    """Rows of all batches of a table, with their ``batch_id``."""
    path, schema = os.path.join(root, name), f"{columns}, batch_id int"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _versions(spark: SparkSession, root: str) -> DataFrame:
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LANDED_SCHEMA)
    return _batches(spark, root, "versions", f"{fields}, month string")


def write_part(rows: DataFrame, root: str, name: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    """Write one batch's rows of a table, replacing those of an earlier try."""
    rows.write.mode("overwrite").partitionBy(*by).parquet(os.path.join(root, name, f"batch_id={int(batch_id)}"))


def read_maintained(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A maintained table as it stands; empty before the first batch."""
    if name == "landed":
        latest = _with_reason(latest_versions(_versions(spark, root), key=READING_AND_DATE))
        return latest.where("reason = ''").drop("reason")
    table = (reading_tables() | report_tables())[name]
    empty = table.build(_with_reason(spark.createDataFrame([], LANDED_SCHEMA)))
    rows = _batches(spark, root, name, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in empty.schema))
    newest = _batches(spark, root, "dates", "date date").groupBy(F.col("date").alias("_date")).agg(F.max("batch_id").alias("_batch"))
    current = rows["date"].eqNullSafe(newest["_date"]) & (rows["batch_id"] == newest["_batch"])
    return rows.join(newest, current, "left_semi").select(*empty.columns)


def apply_batch(arrived: DataFrame, batch_id: int, root: str, report_names: tuple[str, ...] = ()) -> None:
    """Bring the tables under ``root`` up to date with one micro-batch."""
    spark = arrived.sparkSession
    dated = arrived.select(*READING_COLUMNS).withColumn("date", cal.date_of("timestamp"))
    by_date = latest_versions(dated.repartitionByRange("date", "meter_id"), key=READING_AND_DATE)
    # Rows lie by month and in order of their dates: a reader skips other months by folder, other dates by statistics.
    write_part(by_date.withColumn("month", F.date_format("date", "yyyy-MM")).sortWithinPartitions("month", "date"), root, "versions", batch_id, ("month",))

    versions = _versions(spark, root).where(F.col("batch_id") <= batch_id)
    touched = versions.where(F.col("batch_id") == batch_id).select("month", "date").distinct().collect()
    months, dates = {r.month for r in touched}, [r.date for r in touched]
    current = versions.where(cal.is_among("month", list(months)) & cal.is_among("date", dates))
    latest = _with_reason(latest_versions(current, key=READING_AND_DATE)).persist()
    for name, table in (reading_tables() | {name: report_tables()[name] for name in report_names}).items():
        write_part(table.build(latest.where(table.where)), root, name, batch_id)
    write_part(spark.createDataFrame([(d,) for d in dates], "date date").coalesce(1), root, "dates", batch_id)
    latest.unpersist()
