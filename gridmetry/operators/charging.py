"""How far evening peaks would fall if EV charging were spread over the night."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetry.functions import calendar as cal
from gridmetry.functions import exact
from gridmetry.operators.quality import clean_readings
from gridmetry.operators.versions import latest_versions

#: Charging hours of a night: from 18:00 up to 02:00 of the next date.
STARTS_AT, HOURS = 18, 8


def managed_charging_potential(readings: DataFrame) -> DataFrame:
    """Per region and night with readings in every charging hour: the peak as it
    was, and the lowest one that moving the EV load within the night allows.

    Household load stays as it is, so the peak can't fall below its highest
    hour.  Above that, the best plan fills all hours to the same level, which is
    the mean of the night's whole load.
    """
    columns = ["meter_id", "timestamp", "region", "consumption_kwh", "ev_charging_kwh", "fault_flag", "received_at"]
    good = clean_readings(latest_versions(readings.select(*columns))).dropna(subset=["consumption_kwh", "ev_charging_kwh"])
    # Counted from the start of charging, all hours of a night lie on its date.
    since = F.col("timestamp") - F.expr(f"INTERVAL {STARTS_AT} HOUR")
    by_hour = (
        good.where(cal.hour_of(since) < HOURS)
        .groupBy("region", cal.date_of(since).alias("night"), cal.hour_of(since).alias("hour"))
        .agg(exact.sum_units("consumption_kwh").alias("home"), exact.sum_units("ev_charging_kwh").alias("ev"))
    )
    nights = by_hour.groupBy("region", "night").agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("ev").alias("ev"),
        F.max(F.col("home") + F.col("ev")).alias("peak"),
        F.max("home").alias("highest"),
        F.sum(F.col("home") + F.col("ev")).alias("whole"),
    )
    return nights.where(F.col("hours") == HOURS).select(
        "region",
        "night",
        exact.units_to_double("ev").alias("ev_kwh"),
        exact.units_to_double("peak").alias("peak_kwh"),
        exact.units_to_double(F.greatest(F.col("highest"), F.col("whole") / HOURS)).alias("managed_peak_kwh"),
    )
