"""Complete hourly series: measured values, and estimates in the gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetry.functions import calendar as cal
from gridmetry.operators.quality import clean_readings
from gridmetry.operators.versions import latest_versions


def complete_series(readings: DataFrame) -> DataFrame:
    """Every hour of each meter from its first to its last measured one.

    ``status`` is measured, estimated or missing.  An estimate lies on the line
    between the nearest measured values before and after at the same hour of
    day, or is the nearest one where only one side has any; an hour of day that
    was never measured is missing.

    Each measured row adds the gap that follows it, so gaps need no calendar to
    join with.  Windows hold one meter's measured hours: one row per hour.
    """
    columns = ["meter_id", "timestamp", "consumption_kwh", "fault_flag", "received_at"]
    measured = clean_readings(latest_versions(readings.select(*columns))).where("consumption_kwh is not null")
    measured = measured.select("meter_id", "timestamp", "consumption_kwh", cal.hour_of("timestamp").alias("hour"))

    meter = Window.partitionBy("meter_id")
    same_hour = Window.partitionBy("meter_id", "hour").orderBy("timestamp")
    rows = measured.select(
        "*",
        F.min("timestamp").over(meter).alias("first"),
        F.max("timestamp").over(meter).alias("last"),
        F.collect_set("hour").over(meter).alias("hours"),
        F.lag("timestamp").over(same_hour).isNull().alias("opens"),
        F.lead(F.struct("timestamp", "consumption_kwh")).over(same_hour).alias("next"),
    )

    def days(start: Column, end: Column) -> Column:
        return F.floor(cal.hours_between(start, end) / 24).cast("int")

    def at(start: Column, day: Column) -> Column:
        return start + F.make_dt_interval(day)

    def hour(time: Column, value: Column, status: str) -> Column:
        return F.struct(time.alias("timestamp"), value.cast("double").alias("consumption_kwh"), F.lit(status).alias("status"))

    def each_day(first: int | Column, last: Column, make) -> Column:
        """What ``make`` gives for each day number; none if last is before first."""
        return F.when(last >= first, F.transform(F.sequence(F.lit(first), last), make)).otherwise(F.array())

    t, value, after = F.col("timestamp"), F.col("consumption_kwh"), F.col("next")
    apart = days(t, after["timestamp"])
    rise = after["consumption_kwh"] - value
    between = each_day(1, apart - 1, lambda d: hour(at(t, d), value + rise * d / apart, "estimated"))
    behind = each_day(1, days(t, F.col("last")), lambda d: hour(at(t, d), value, "estimated"))
    before = each_day(1, days(F.col("first"), t), lambda d: hour(at(t, -d), value, "estimated"))

    def never_measured(h: Column) -> Column:
        start = F.col("first") + F.make_dt_interval(hours=(h - F.hour("first") + 24) % 24)
        return each_day(0, days(start, F.col("last")), lambda d: hour(at(start, d), F.lit(None), "missing"))

    absent = F.array_except(F.sequence(F.lit(0), F.lit(23)), F.col("hours"))
    none = F.array().cast("array<struct<timestamp:timestamp_ntz,consumption_kwh:double,status:string>>")
    series = F.concat(
        F.array(hour(t, value, "measured")),
        F.when(after.isNotNull(), between).otherwise(behind),
        F.when(F.col("opens"), before).otherwise(none),
        F.when(t == F.col("first"), F.flatten(F.transform(absent, never_measured))).otherwise(none),
    )
    return rows.select("meter_id", F.inline(series))
