"""Per-reading enrichment: calendar fields and expected-load / weather curves.

Each function appends columns to a readings DataFrame and keeps every input
row, so they chain with ``DataFrame.transform`` and fuse into one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetry.functions import calendar as cal
from gridmetry.functions import weather


def with_calendar(readings: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Append hour, day_of_week (Sunday = 1), month, date and is_weekend."""
    d = cal.date_of(ts)
    return readings.withColumns(
        {
            "hour": cal.hour_of(ts),
            "day_of_week": cal.day_of_week(d),
            "month": cal.month_of(d),
            "date": d,
            "is_weekend": cal.is_weekend(d),
        }
    )


def with_load_shape(readings: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Append the typical load weight of the hour and the weekend factor."""
    return readings.withColumns(
        {"load_shape": weather.load_shape(ts), "weekend_factor": weather.weekend_factor(ts)}
    )


def with_seasonal_temperature(readings: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Append the seasonal normal temperature of the reading's date."""
    return readings.withColumn("normal_temperature_c", weather.normal_temperature(ts))


def with_thermal_factor(readings: DataFrame, temp: str = "temperature_c") -> DataFrame:
    """Append the heating/cooling uplift of the reported temperature."""
    return readings.withColumn("thermal_factor", weather.thermal_factor(temp))


def with_solar_potential(readings: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Append the expected rooftop solar yield of the hour and season."""
    return readings.withColumn("solar_potential_kwh", weather.solar_potential(ts))


def with_ev_window(readings: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Append in_ev_window: 1 for hours 18-23, 0 and 1."""
    return readings.withColumn("in_ev_window", weather.in_ev_window(ts))
