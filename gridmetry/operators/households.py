"""What single households use: response to cold, and comparison with others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmetry.functions import calendar as cal
from gridmetry.functions import exact
from gridmetry.operators.quality import clean_readings
from gridmetry.operators.registry import region_code
from gridmetry.operators.versions import latest_versions

#: Mean temperature of a day below which homes are heated.
COLD_BELOW_C = 10


def meter_weather_response(readings: DataFrame) -> DataFrame:
    """Per meter: how its daily load rises with each degree below COLD_BELOW_C.

    The line load = base_kwh + kwh_per_degree * cold is fitted by least squares
    to the dates with 24 good hours, for all meters in one grouped aggregation.
    Without two different temperatures there is no line, and its columns are null.
    """
    columns = ["meter_id", "timestamp", "consumption_kwh", "temperature_c", "fault_flag", "received_at"]
    good = clean_readings(latest_versions(readings.select(*columns))).dropna(subset=["consumption_kwh", "temperature_c"])
    days = good.groupBy("meter_id", cal.date_of("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("n"), exact.sum_units("consumption_kwh").alias("load"), exact.sum_units("temperature_c").alias("warmth")
    )
    cold = F.greatest(F.lit(0.0), F.lit(float(COLD_BELOW_C)) - exact.exact_mean("warmth", "n"))
    days = days.where("n = 24").select("meter_id", exact.units_to_double("load").alias("load"), cold.alias("cold"))
    lines = days.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("days"),
        (F.min("cold") < F.max("cold")).alias("sloped"),
        (F.min("load") < F.max("load")).alias("varied"),
        F.regr_intercept("load", "cold").alias("base"),
        F.regr_slope("load", "cold").alias("slope"),
        F.regr_r2("load", "cold").alias("fit"),
    )
    return lines.select(
        "meter_id",
        "days",
        F.when(F.col("sloped"), F.col("base")).alias("base_kwh"),
        F.when(F.col("sloped"), F.col("slope")).alias("kwh_per_degree"),
        F.when(F.col("sloped"), F.try_divide("slope", "base")).alias("relative_response"),
        F.when(F.col("sloped") & F.col("varied"), F.col("fit")).alias("r2"),
    )


def usage_comparison(readings: DataFrame, grid_regions: DataFrame) -> DataFrame:
    """Per meter and month: its mean hourly consumption beside that of all
    meters in the same kind of area.

    Groups may hold a large part of all meters.  They are reduced to the number
    of meters per different mean (4 decimals) before anything is ranked, and
    meters look up their rank by their own mean.
    """
    columns = ["meter_id", "timestamp", "consumption_kwh", "fault_flag", "received_at"]
    clean = clean_readings(latest_versions(readings.select(*columns))).where("consumption_kwh is not null")
    month = F.trunc(cal.date_of("timestamp"), "month").alias("month")
    sums = clean.groupBy("meter_id", month).agg(exact.sum_units("consumption_kwh").alias("u"), F.count("consumption_kwh").alias("n"))
    means = sums.select("meter_id", "month", region_code(), exact.rounded_mean("u", "n", 4).alias("mean"))
    areas = grid_regions.select("region_code", "area_type")
    means = means.join(areas, "region_code", "left").drop("region_code")

    group = ["month", "area_type"]
    counts = means.groupBy(*group, "mean").agg(F.count(F.lit(1)).alias("same"))
    whole = Window.partitionBy(*group)
    up_to = whole.orderBy("mean").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.select(
        *[F.col(c).alias(f"_{c}") for c in (*group, "mean")],
        F.sum("same").over(whole).alias("group_meters"),
        F.sum("same").over(up_to).alias("up_to"),
        "same",
    )
    of_group = Window.partitionBy("_month", "_area_type")
    median = F.min(F.when(F.col("up_to") * 2 >= F.col("group_meters"), F.col("_mean"))).over(of_group)
    ranked = ranked.withColumn("group_median_kwh", median)
    same = (means["month"] == ranked["_month"]) & means["area_type"].eqNullSafe(ranked["_area_type"]) & (means["mean"] == ranked["_mean"])
    return means.join(ranked, same).select(
        "meter_id",
        "month",
        "area_type",
        F.col("mean").alias("avg_consumption_kwh"),
        "group_meters",
        "group_median_kwh",
        F.try_divide(F.col("up_to") - F.col("same"), F.col("group_meters") - 1).cast("double").alias("lower_share"),
    )
