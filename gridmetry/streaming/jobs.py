"""Streaming jobs: readings tables with their reports, and late arrivals.

Each job reads a folder of readings files as a stream and keeps its progress
in a checkpoint folder under ``root``.  It processes whatever has arrived and
returns; run again on the same ``root``, it resumes where it stopped.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from gridmetry.functions import calendar as cal
from gridmetry.operators import reports
from gridmetry.operators.quality import LATE_AFTER_HOURS
from gridmetry.schema import READINGS_SCHEMA
from gridmetry.session import path_exists
from gridmetry.streaming.tables import apply_batch, read_maintained

log = logging.getLogger(__name__)

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

ARRIVALS_SCHEMA = T.StructType(
    [
        T.StructField("arrival_date", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("late_rows", T.LongType()),
    ]
)


def readings_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings files under ``source`` as a stream with the fixed schema,
    oldest files first."""
    reader = spark.readStream.schema(READINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_to_end(writer: DataStreamWriter, root: str, state_partitions: int | None = None, state_on_disk: bool = False) -> None:
    """Process everything that has arrived, with progress kept under ``root``; a failure is raised.

    ``state_partitions`` sets how many parts Spark's state has from the first start on,
    ``state_on_disk`` keeps a state that may outgrow the executors' memory in RocksDB.
    """
    spark = SparkSession.active()
    settings = {"spark.sql.shuffle.partitions": state_partitions, STATE_STORE: ROCKSDB if state_on_disk else None}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value or before[key])  # a query takes a copy of the settings when it starts
    try:
        query = writer.option("checkpointLocation", os.path.join(root, "_checkpoint")).trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    query.awaitTermination()
    for p in query.recentProgress:
        log.info("stream batch %s: %s rows, %s", p["batchId"], p["numInputRows"], p["durationMs"])


def maintain_readings(
    spark: SparkSession,
    source: str,
    root: str,
    report_names: tuple[str, ...] = (),
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep the tables landed, invalid and quarantine under ``root``, and the
    reports named: hourly_grid_load, daily_region_summary, fault_counts.

    Read them with :func:`gridmetry.streaming.tables.read_maintained`.  The
    reports of a stream are chosen at its first start: one added later covers
    only the dates touched from then on.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Streams run without adaptive execution for the sake of their state; this one keeps none.
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", True)
        apply_batch(batch, batch_id, root, report_names)

    run_to_end(readings_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(handle), root)


def peak_demand_result(spark: SparkSession, root: str) -> DataFrame:
    """Each day's peak hour and load, from the maintained hourly_grid_load."""
    return reports.peak_demand_per_day(read_maintained(spark, root, "hourly_grid_load"))


def late_arrivals_stream(
    spark: SparkSession,
    source: str,
    root: str,
    max_files_per_trigger: int | None = None,
    state_partitions: int = 8,
) -> None:
    """Per arrival day, maintain received rows and late rows (> 48 h after
    their hour).  Every arriving row counts, repeats included.

    The counts are Spark's own streaming aggregation, whose state is one row
    per arrival day, so a few partitions are enough whatever the volume.  Each
    batch replaces the days it updated.
    """
    late = cal.hours_between("timestamp", "received_at") > LATE_AFTER_HOURS
    counts = (
        readings_stream(spark, source, max_files_per_trigger)
        .groupBy(cal.date_of("received_at").alias("arrival_date"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = batch.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        days.partitionBy("arrival_date").parquet(os.path.join(root, "late_arrivals"))

    run_to_end(counts.writeStream.outputMode("update").foreachBatch(handle), root, state_partitions)


def late_arrivals_result(spark: SparkSession, root: str) -> DataFrame:
    """Received and late rows per arrival day so far."""
    path = os.path.join(root, "late_arrivals")
    if not path_exists(spark, path):
        return spark.createDataFrame([], ARRIVALS_SCHEMA)
    return spark.read.schema(ARRIVALS_SCHEMA).parquet(path).select(*ARRIVALS_SCHEMA.names)
