"""Meters that have stopped sending, watched as messages arrive.

Each batch joins its own messages to the last one of every meter so far, and
writes the silences that have ended and every meter's last message.  A meter
whose last message is long ago is silent now.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmetry.functions import calendar as cal
from gridmetry.session import path_exists, remove_made_folder
from gridmetry.streaming.jobs import readings_stream, run_to_end

#: Two missed daily uploads.
SILENT_AFTER_HOURS = 60
SILENCES = "meter_id string, silent_from timestamp_ntz, silent_until timestamp_ntz"


def next_messages(messages: DataFrame, last: DataFrame) -> DataFrame:
    """Each meter's messages with the time of the next one, from its last known
    message on.  Copies and messages from before that say nothing new."""
    both = messages.select("meter_id", "received_at", F.lit(None).cast("timestamp_ntz").alias("known")).union(
        last.select("meter_id", "silent_from", "silent_from")
    )
    times = both.groupBy("meter_id", "received_at").agg(F.max("known").alias("known"))
    meter = Window.partitionBy("meter_id")
    known = times.withColumn("known", F.max("known").over(meter)).where("known is null or received_at >= known")
    until = F.lead("received_at").over(meter.orderBy("received_at"))
    return known.select("meter_id", F.col("received_at").alias("silent_from"), until.alias("silent_until"))


def silent_meters_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Keep track of silences of more than SILENT_AFTER_HOURS between a meter's
    messages.  Read them with :func:`silent_meters`, at any time.

    Messages are expected in order of ``received_at``.  A batch starts from what
    its predecessor wrote and replaces its own output when it is replayed.
    """
    made: list[str] = []

    def watch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        session.conf.set("spark.sql.adaptive.enabled", True)
        folder = os.path.join(root, "silences", "batch_id={}")
        before = os.path.join(folder.format(batch_id - 1), "ended=false")
        known = path_exists(session, before)
        last = session.read.schema(SILENCES).parquet(before) if known else session.createDataFrame([], SILENCES)
        gaps = next_messages(batch, last).withColumn("ended", F.col("silent_until").isNotNull())
        long = cal.hours_between("silent_from", "silent_until") > SILENT_AFTER_HOURS
        gaps.where(~F.col("ended") | long).write.mode("overwrite").partitionBy("ended").parquet(folder.format(batch_id))
        # Only the newest last messages count; a replay needs those before them too.
        made.append(os.path.join(folder.format(batch_id), "ended=false"))
        if len(made) > 2:
            remove_made_folder(session, made.pop(0))

    run_to_end(readings_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(watch), root)


def silent_meters(spark: SparkSession, root: str) -> DataFrame:
    """Silences so far.  ``silent_until`` is null while one lasts, as seen from
    the newest message of all."""
    path = os.path.join(root, "silences")
    if not path_exists(spark, path):
        return spark.createDataFrame([], SILENCES)
    rows = spark.read.schema(f"{SILENCES}, batch_id int, ended boolean").parquet(path)
    newest = rows.agg(F.max("batch_id")).first()[0]
    last = rows.where((F.col("batch_id") == newest) & ~F.col("ended"))
    now = F.lit(last.agg(F.max("silent_from")).first()[0]).cast("timestamp_ntz")
    lasting = last.where(cal.hours_between("silent_from", now) > SILENT_AFTER_HOURS)
    return rows.where("ended").union(lasting).select("meter_id", "silent_from", "silent_until")
