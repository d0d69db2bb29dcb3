"""Writers: landed readings, tables, and headered CSV reports.

Everything is written by the executors straight to the target URI; nothing
is collected to the driver or staged on a local disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridmetry.functions import calendar as cal
from gridmetry.schema import READINGS_SCHEMA
from gridmetry.sources import csv_text

LANDED_SCHEMA = T.StructType(READINGS_SCHEMA.fields + [T.StructField("date", T.DateType())])


def land_readings(
    readings: DataFrame,
    path: str,
    format: str = "parquet",
    max_records_per_file: int = 5_000_000,
    rebalance: bool = True,
) -> None:
    """Write readings partitioned by ``date`` (of ``timestamp``), replacing the
    previous copy.

    The rows are rebalanced on ``date`` first: adaptive execution splits a
    large date into several tasks and merges small dates into one, so each
    task writes few, well-sized files into few date folders, instead of every
    task writing a file into every date.  A filter on ``date`` when reading
    back prunes whole folders.  Pass ``rebalance=False`` when the rows are
    already range-partitioned by date, as ingestion leaves them.
    """
    out = readings if "date" in readings.columns else readings.withColumn("date", cal.date_of("timestamp"))
    if rebalance:
        out = out.hint("rebalance", "date")
    (
        out.write.mode("overwrite")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("date")
        .format(format)
        .save(path)
    )


def read_landed(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Read landed readings back with their schema (date as a date column)."""
    return spark.read.schema(LANDED_SCHEMA).format(format).load(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table, replacing the previous copy."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def export_report(df: DataFrame, path: str, order_by: list[str]) -> None:
    """Write a report as headered CSV, rows ordered by its grain.

    The sort is global: part files are numbered in order and each holds a
    contiguous, ordered range, so reading them in name order gives the report
    in grain order.  Text comes back as it is; null stays apart from empty text.
    """
    (
        df.orderBy(*order_by)
        .write.mode("overwrite")
        .options(**csv_text.WRITE)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(path)
    )


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported CSV report back with its schema."""
    return (
        spark.read.schema(schema)
        .options(**csv_text.READ)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(path)
    )
