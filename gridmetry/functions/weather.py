"""Expected-load and weather curves of a reading, as native column expressions.

They describe a typical household: a daily load shape with a morning and an
evening peak, a lighter weekend, a seasonal normal temperature, the heating and
cooling uplift of a given temperature, the expected rooftop solar yield of an
hour, and the evening and night window in which EV chargers run.  All
constants are keyword parameters with the defaults below.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmetry.functions.calendar import day_of_year0, hour_of, is_weekend

# Load shape: baseline plus two Gaussian peaks, capped at 1.
LOAD_BASELINE = 0.25
EVENING_PEAK_HOUR, EVENING_WEIGHT, EVENING_SPREAD = 19, 0.55, 12.5
MORNING_PEAK_HOUR, MORNING_WEIGHT, MORNING_SPREAD = 8, 0.35, 8.0
WEEKEND_FACTOR = 0.85

# Seasonal normal temperature: 9 - 9*cos(2*pi*(d - 15)/365).
SEASON_MEAN_C, SEASON_AMPLITUDE_C, SEASON_LAG_DAYS = 9.0, 9.0, 15

# Thermal uplift: 2% per degree below 10 C, 1.5% per degree above 24 C.
HEATING_BASE_C, HEATING_RATE = 10.0, 0.02
COOLING_BASE_C, COOLING_RATE = 24.0, 0.015

# Solar: 1.8 kWh at noon on midsummer (day 172), zero outside 06:00-18:00.
SOLAR_PEAK_KWH, SOLAR_MIDSUMMER_DAY = 1.8, 172
SOLAR_FIRST_HOUR, SOLAR_LAST_HOUR = 6, 18

# EV charging window: 18:00 to 01:59.
EV_WINDOW_HOURS = (18, 19, 20, 21, 22, 23, 0, 1)

DAYS_PER_YEAR = 365.0


def load_shape(ts: str | Column = "timestamp") -> Column:
    """Typical household load weight of the hour, 0-1."""
    h = hour_of(ts).cast("double")
    evening = F.exp(-F.pow(h - EVENING_PEAK_HOUR, 2) / EVENING_SPREAD)
    morning = F.exp(-F.pow(h - MORNING_PEAK_HOUR, 2) / MORNING_SPREAD)
    shape = LOAD_BASELINE + EVENING_WEIGHT * evening + MORNING_WEIGHT * morning
    return F.least(F.lit(1.0), shape)


def weekend_factor(ts: str | Column = "timestamp", factor: float = WEEKEND_FACTOR) -> Column:
    """``factor`` on Saturdays and Sundays, otherwise 1."""
    return F.when(is_weekend(F.to_date(ts)) == 1, F.lit(factor)).otherwise(F.lit(1.0))


def normal_temperature(ts: str | Column = "timestamp") -> Column:
    """Seasonal normal temperature of the reading's date, in degrees C."""
    d = day_of_year0(F.to_date(ts)).cast("double")
    angle = F.lit(2.0 * math.pi / DAYS_PER_YEAR) * (d - SEASON_LAG_DAYS)
    return F.lit(SEASON_MEAN_C) - F.lit(SEASON_AMPLITUDE_C) * F.cos(angle)


def thermal_factor(temp: str | Column = "temperature_c") -> Column:
    """1 + heating uplift below 10 C + cooling uplift above 24 C; null for null T."""
    t = F.col(temp) if isinstance(temp, str) else temp
    heat = F.greatest(F.lit(0.0), F.lit(HEATING_BASE_C) - t)
    cool = F.greatest(F.lit(0.0), t - F.lit(COOLING_BASE_C))
    # greatest() skips nulls, so guard the null temperature explicitly.
    return F.when(t.isNotNull(), 1.0 + HEATING_RATE * heat + COOLING_RATE * cool)


def solar_potential(ts: str | Column = "timestamp") -> Column:
    """Expected rooftop solar yield of the hour, kWh; 0 outside 06:00-18:00."""
    h = hour_of(ts)
    d = day_of_year0(F.to_date(ts)).cast("double")
    daily = F.sin(F.lit(math.pi) * (h.cast("double") - SOLAR_FIRST_HOUR) / 12.0)
    season = 0.5 + 0.5 * F.cos(
        F.lit(2.0 * math.pi / DAYS_PER_YEAR) * (d - SOLAR_MIDSUMMER_DAY)
    )
    value = F.greatest(F.lit(0.0), SOLAR_PEAK_KWH * daily * season)
    return F.when(h.between(SOLAR_FIRST_HOUR, SOLAR_LAST_HOUR), value).otherwise(
        F.lit(0.0)
    )


def in_ev_window(ts: str | Column = "timestamp") -> Column:
    """1 inside the evening and night EV charging window, otherwise 0."""
    return F.when(hour_of(ts).isin(*EV_WINDOW_HOURS), F.lit(1)).otherwise(F.lit(0))
