"""Outages: hours in which many meters of a region are missing or faulty at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmetry.functions import calendar as cal
from gridmetry.operators.quality import clean_readings
from gridmetry.operators.registry import region_code
from gridmetry.operators.versions import latest_versions

#: A region is disturbed when at least so many meters are out, and one in so many of its active ones.
LEAST_OUT, ONE_IN = 2, 10


def meters_by_hour(readings: DataFrame) -> DataFrame:
    """Per region and hour: meters that are active, and those of them that are out.

    A meter is active from its first to its last reading.  It is out in an hour
    unless the latest version of that reading is good and has a consumption.
    Active meters are a running sum of first and last readings, so meters are
    never multiplied by hours; a region's window has one row per hour.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    columns = ["meter_id", "timestamp", "consumption_kwh", "fault_flag", "received_at"]
    good = clean_readings(latest_versions(readings.select(*columns))).where("consumption_kwh is not null")
    good = good.select(region_code(), "timestamp", F.lit(0).alias("change"), F.lit(1).alias("good"))
    spans = readings.groupBy("meter_id").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    spans = spans.select(region_code(), "first", "last").where("first is not null")
    changes = spans.select("region_code", "first", F.lit(1), F.lit(0)).union(
        spans.select("region_code", F.col("last") + hour, F.lit(-1), F.lit(0))
    )
    reach = spans.groupBy("region_code").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    hours = reach.select("region_code", F.explode(F.sequence("first", "last", hour)), F.lit(0), F.lit(0))

    per_hour = good.union(changes).union(hours).groupBy("region_code", "timestamp").agg(F.sum("change").alias("change"), F.sum("good").alias("good"))
    so_far = Window.partitionBy("region_code").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    active = per_hour.withColumn("active", F.sum("change").over(so_far))
    return active.select("region_code", F.col("timestamp").alias("hour"), "active", (F.col("active") - F.col("good")).alias("out"))


def outage_events(readings: DataFrame) -> DataFrame:
    """Runs of hours in which a region is disturbed, with the meters affected.

    One broken meter is no outage: at least LEAST_OUT meters, and one in ONE_IN
    of the region's active ones, must be out.  Hours that follow each other form
    one event, across midnight too.
    """
    disturbed = meters_by_hour(readings).where((F.col("out") >= LEAST_OUT) & (F.col("out") * ONE_IN >= F.col("active")))
    in_order = Window.partitionBy("region_code").orderBy("hour")
    follows = F.coalesce(cal.hours_between(F.lag("hour").over(in_order), "hour") == 1, F.lit(False))
    numbered = disturbed.withColumn("fresh", (~follows).cast("int")).withColumn("event", F.sum("fresh").over(in_order))
    return numbered.groupBy("region_code", "event").agg(
        F.min("hour").alias("start_hour"),
        F.max("hour").alias("end_hour"),
        F.count(F.lit(1)).alias("hours"),
        F.max("out").alias("max_meters_out"),
        F.sum("out").alias("lost_readings"),
    ).drop("event")
