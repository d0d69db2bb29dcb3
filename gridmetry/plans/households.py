"""Runs for single households: completed series, comparisons, data requests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmetry.functions import calendar as cal
from gridmetry.operators.estimation import complete_series
from gridmetry.operators.households import usage_comparison
from gridmetry.schema import METERS_SCHEMA, READING_COLUMNS, READINGS_SCHEMA
from gridmetry.sources.sinks import export_report, read_report, write_table

#: Folders that landed histories are spread over by meter.
METER_GROUPS = 64


def interval_estimation_run(readings: DataFrame, path: str) -> DataFrame:
    """Write every meter's complete hourly series, a folder per date, replacing
    the earlier result."""
    series = complete_series(readings)
    dated = series.withColumn("date", cal.date_of("timestamp"))
    write_table(dated.hint("rebalance", "date"), path, ["date"])
    return readings.sparkSession.read.schema(dated.schema).parquet(path).select(*series.columns)


def usage_comparison_run(readings: DataFrame, grid_regions: DataFrame, path: str) -> DataFrame:
    """Write the monthly comparison of households, a folder per month, replacing
    the earlier result."""
    compared = usage_comparison(readings, grid_regions)
    write_table(compared.hint("rebalance", "month"), path, ["month"])
    return readings.sparkSession.read.schema(compared.schema).parquet(path).select(*compared.columns)


def _meter_group(meter_id, groups: int):
    return F.pmod(F.xxhash64(meter_id), F.lit(groups)).cast("int")


def land_meter_history(readings: DataFrame, path: str, groups: int = METER_GROUPS) -> None:
    """Write every message as it is, laid out for questions about one meter.

    A meter's rows lie in one of ``groups`` folders, which its serial number
    gives.  Rows are in order of the meters, so a folder's files and row groups
    cover few of them each, and a reader skips the others by their statistics.
    """
    rows = readings.select(*READING_COLUMNS).withColumn("meter_group", _meter_group(F.col("meter_id"), groups))
    order = ["meter_group", "meter_id", "timestamp"]
    write_table(rows.repartitionByRange(*order).sortWithinPartitions(*order), path, ["meter_group"])


def read_meter_history(spark: SparkSession, path: str, meter_id: str, groups: int = METER_GROUPS) -> DataFrame:
    """One meter's messages; only its folder is read.  ``groups`` as landed."""
    schema = T.StructType(READINGS_SCHEMA.fields + [T.StructField("meter_group", T.IntegerType())])
    rows = spark.read.schema(schema).parquet(path)
    mine = (F.col("meter_group") == _meter_group(F.lit(meter_id), groups)) & (F.col("meter_id") == meter_id)
    return rows.where(mine).select(*READING_COLUMNS)


def meter_data_request_run(spark: SparkSession, history_path: str, meters: DataFrame, meter_id: str, out_dir: str) -> DataFrame:
    """Everything stored about one meter, for the household that asks for it.

    Writes ``readings`` and ``registry`` as headered CSV in order of time, and
    returns the readings.  Superseded, faulty and incomplete messages are
    included; copies appear once.  A meter without data gives empty files.
    """
    found = read_meter_history(spark, history_path, meter_id).dropDuplicates(["timestamp", "received_at"])
    path = os.path.join(out_dir, "readings")
    export_report(found, path, ["timestamp", "received_at"])
    records = meters.where(F.col("meter_id") == meter_id).dropDuplicates(["updated_at"])
    export_report(records.select(*METERS_SCHEMA.names), os.path.join(out_dir, "registry"), ["updated_at"])
    return read_report(spark, path, READINGS_SCHEMA)
