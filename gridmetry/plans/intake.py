"""Intake of CSV files with damaged records: nothing fails, nothing is lost."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmetry.schema import MEASURED_COLUMNS, MEASURED_SCHEMA
from gridmetry.sources import csv_text
from gridmetry.sources.csv_readings import TIMESTAMP_FORMAT
from gridmetry.sources.sinks import write_table

log = logging.getLogger(__name__)


def _has_all_fields(record: str) -> Column:
    """Whether a record's text splits into the nine fields, whatever they hold."""
    parsing = {k: str(v) for k, v in csv_text.READ.items() if k not in ("header", "enforceSchema")}
    schema = ", ".join(f"{c} string" for c in (*MEASURED_COLUMNS, "_damaged"))
    return F.from_csv(record, schema, parsing | {"columnNameOfCorruptRecord": "_damaged"})["_damaged"].isNull()


def read_records(spark: SparkSession, source: str | list[str]) -> DataFrame:
    """Typed rows of readings files with ``record`` and ``problem``.

    Both are null for good rows.  A bad record keeps its exact text, without the
    final line end; its problem is ``fields`` when it hasn't nine of them, and
    ``type`` when one doesn't fit its column.  A missing or reordered header
    column fails the read.
    """
    schema = T.StructType(MEASURED_SCHEMA.fields + [T.StructField("record", T.StringType())])
    rows = (
        spark.read.schema(schema)
        .options(**csv_text.READ)
        .option("columnNameOfCorruptRecord", "record")
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .csv(source)
    )
    problem = F.when(F.col("record").isNotNull(), F.when(_has_all_fields("record"), "type").otherwise("fields"))
    return rows.withColumn("problem", problem)


def read_good_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The good records that a run landed under ``out_dir``."""
    return spark.read.schema(MEASURED_SCHEMA).parquet(os.path.join(out_dir, "records", "status=good"))


def damaged_csv_intake_run(spark: SparkSession, source: str | list[str], out_dir: str) -> DataFrame:
    """Land the good records of CSV files and keep the bad ones for repair.

    Files are parsed once.  Good records become a typed table, see
    :func:`read_good_records`; the bad ones are returned as written: their text
    and problem.  The numbers of both are logged.
    """
    path = os.path.join(out_dir, "records")
    rows = read_records(spark, source)
    status = F.when(F.col("problem").isNull(), "good").otherwise("bad")
    written = rows.withColumn("status", status)
    write_table(written, path, ["status"])
    all_rows = spark.read.schema(written.schema).parquet(path)
    counts = {r["status"]: r["count"] for r in all_rows.groupBy("status").count().collect()}
    log.info("csv intake: good=%d bad=%d", counts.get("good", 0), counts.get("bad", 0))
    return all_rows.where("status = 'bad'").select("record", "problem")
