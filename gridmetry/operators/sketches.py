"""Approximate aggregates with bounded error.

They use mergeable sketches (Greenwald-Khanna for quantiles, HyperLogLog for
distinct counts) that Spark combines map-side, so a hot region or day is
reduced in parallel instead of being gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmetry.functions import calendar as cal
from gridmetry.operators.quality import clean_readings

# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# HyperLogLog++ relative standard deviation.
DISTINCT_RSD = 0.01
# Binary logarithm of the registers in a stored day's sketch: its estimates have a standard deviation of 0.8%.
SKETCH_BITS = 14


def approx_consumption_quantiles(
    readings: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.95, 0.99)
) -> DataFrame:
    """Per region: exact count and approximate p50, p95, p99 of clean hourly
    consumption."""
    clean = clean_readings(readings).filter(F.col("consumption_kwh").isNotNull())
    g = clean.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("consumption_kwh", list(quantiles), QUANTILE_ACCURACY).alias("q"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return g.select("region", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct_meters(readings: DataFrame) -> DataFrame:
    """Per date: exact readings rows and approximate distinct reporting meters."""
    return readings.groupBy(cal.date_of("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("meter_id", DISTINCT_RSD).alias("meters"),
    )


def daily_meter_sketches(readings: DataFrame) -> DataFrame:
    """Per date: a sketch of the meters that reported, of 16 kB at most.

    Sketches of any dates can be merged, so a stored table of them answers
    questions about any period without the readings.
    """
    return readings.groupBy(cal.date_of("timestamp").alias("date")).agg(F.hll_sketch_agg("meter_id", SKETCH_BITS).alias("meters"))


def active_meters(sketches: DataFrame, periods: tuple[int, ...] = (7, 30, 365)) -> DataFrame:
    """Per date: about how many meters reported in the days that end with it.

    Dates without readings are included.  The windows hold one sketch per date.
    """
    days = sketches.where("date is not null")
    calendar = days.agg(F.min("date").alias("a"), F.max("date").alias("b")).where("a is not null").select(F.explode(F.sequence("a", "b")).alias("date"))
    by_day = calendar.join(days, "date", "left").withColumn("day", F.unix_date("date"))

    def active(n: int):
        merged = F.hll_union_agg("meters").over(Window.orderBy("day").rangeBetween(1 - n, 0))
        return F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).cast("bigint").alias(f"meters_{n}d")

    return by_day.select("date", *map(active, periods))
