"""Changes of the daily regional consumption, published as readings arrive.

Spark's state holds the versions of each meter's day.  A newer version takes
its predecessor's consumption off the total and adds its own, so a batch costs
as much as the meters' days that arrive in it, not as the whole days that they
touch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmetry.functions import calendar as cal
from gridmetry.functions import exact
from gridmetry.schema import FLAG_GOOD
from gridmetry.session import path_exists
from gridmetry.streaming.jobs import readings_stream, run_to_end

CHANGES = "arrival_date date, date date, region string, change bigint"


def version_changes(versions: DataFrame) -> DataFrame:
    """What the versions marked ``is_new`` change, by arrival date, date and region.

    ``versions`` holds all versions of the readings concerned.  Copies change
    nothing, nor does a new version that is older than one known before.
    """
    reading = Window.partitionBy("meter_id", "timestamp").orderBy("received_at", "is_new")
    known = F.max(F.when(~F.col("is_new"), F.col("received_at")))
    ranked = versions.select(
        "*",
        known.over(reading.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("known"),
        F.lag(F.struct("received_at", "region", "units")).over(reading).alias("old"),
    )
    latest = ranked.where("is_new and (known is null or received_at > known) and (old is null or received_at > old.received_at)")
    gone = F.struct(F.col("old.region").alias("region"), (-F.col("old.units")).alias("change"))
    both = F.array(F.struct("region", F.col("units").alias("change")), F.when(F.col("old").isNotNull(), gone))
    changes = latest.select(cal.date_of("received_at").alias("arrival_date"), cal.date_of("timestamp").alias("date"), F.inline(both))
    return changes.where("change <> 0").groupBy("arrival_date", "date", "region").agg(F.sum("change").alias("change"))


def consumption_changes_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Publish how each arrival day changes the consumption per date and region.

    Read the result with :func:`consumption_changes`.  Rows are expected in
    order of ``received_at``; repeats change nothing, and a version older than
    the one held is passed over.  Each batch writes a folder of its own, which a
    replay replaces, so a restart loses and repeats nothing.
    """
    counted = F.when(F.col("fault_flag") == FLAG_GOOD, exact.units("consumption_kwh"))
    # Within a batch the current time is one value, which a replay keeps: it tells the batch's own rows from those held.
    version = F.struct("timestamp", "received_at", "region", F.coalesce(counted, F.lit(0)).alias("units"), F.current_timestamp().alias("taken"))
    held = (
        readings_stream(spark, source, max_files_per_trigger)
        .select("meter_id", cal.date_of("timestamp").alias("date"), version.alias("version"))
        .groupBy("meter_id", "date")
        .agg(F.collect_list("version").alias("versions"))
        .select("meter_id", "versions", F.current_timestamp().alias("now"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        versions = batch.select("meter_id", "now", F.inline("versions")).withColumn("is_new", F.col("taken") == F.col("now"))
        sums = version_changes(versions)
        sums.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, "changes", f"batch_id={int(batch_id)}"))

    run_to_end(held.writeStream.outputMode("update").foreachBatch(publish), root, spark.sparkContext.defaultParallelism, state_on_disk=True)


def consumption_changes(spark: SparkSession, root: str) -> DataFrame:
    """The changes published so far, one row per arrival date, date and region
    whose total changed that day."""
    path = os.path.join(root, "changes")
    published = spark.read.schema(CHANGES).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], CHANGES)
    sums = published.groupBy("arrival_date", "date", "region").agg(F.sum("change").alias("change")).where("change <> 0")
    return sums.select("arrival_date", "date", "region", exact.units_to_double("change").alias("change_kwh"))
