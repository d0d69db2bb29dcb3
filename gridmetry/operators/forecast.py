"""Forecasts made a day ahead, from the calendar and the weather forecast.

The models are linear regressions fitted like the peak model.  They learn
from days gone by and predict from what is known on the evening before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetry.functions import calendar as cal
from gridmetry.functions import exact, weather
from gridmetry.functions.split import day_bucket, split_of
from gridmetry.operators import peak_model as pm

PEAK_FEATURES = ["temperature_c", "day_of_week", "month", "is_weekend"]
LOAD_FEATURES = ["usual", "usual_weekend", "usual_heating", "usual_cooling"]
#: The regional forecast learns from the dates before this one.
FORECAST_FROM = "2025-10-01"

RANGE_FEATURES = ["is_weekend", "heating", "cooling"]
#: Days whose errors give a forecast's range, and the errors' quantiles taken: a little
#: wider than 5% and 95%, as so few days show too little of the tails.
ERROR_DAYS, ERROR_QUANTILES = 90, (0.04, 0.96)


def _days(daily: DataFrame, bulletins: DataFrame) -> DataFrame:
    """Every date with bulletins: the mean observed and forecast temperature of
    all regions, calendar features, and the grid's peak where it is known."""
    kinds = ("observed", "forecast")
    sums = [exact.sum_units(f"{k}_temperature_c").alias(f"{k}_units") for k in kinds]
    counts = [F.count(f"{k}_temperature_c").alias(f"{k}_n") for k in kinds]
    return (
        bulletins.groupBy("date").agg(*sums, *counts)
        .join(daily.select("date", pm.LABEL), "date", "left")
        .select(
            "date",
            *[exact.exact_mean(f"{k}_units", f"{k}_n").alias(k) for k in kinds],
            cal.day_of_week("date").alias("day_of_week"),
            cal.month_of("date").alias("month"),
            cal.is_weekend("date").alias("is_weekend"),
            pm.LABEL,
        )
    )


def day_ahead_days(daily: DataFrame, bulletins: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Days to learn from and days to forecast, with the peak model's calendar
    features and the mean temperature of all regions.

    Training days have a peak, an observed temperature and a hash bucket of the
    training share; their temperature is the observed one.  All other days
    with a forecast temperature are forecast from that.
    """
    days = _days(daily, bulletins)
    learns = F.col(pm.LABEL).isNotNull() & F.col("observed").isNotNull() & (split_of(day_bucket("date")) == "train")
    train = days.filter(learns).withColumn("temperature_c", F.col("observed"))
    ahead = days.filter(~learns & F.col("forecast").isNotNull()).withColumn("temperature_c", F.col("forecast"))
    return train, ahead


def _load_features(partials: DataFrame, bulletins: DataFrame, start: Column) -> DataFrame:
    """Per region, date and hour: the actual mean load, the region's usual load
    at that hour before ``start``, and that load times weekend and weather."""
    hours = partials.filter(F.col("cons_n") > 0)
    past = hours.filter(F.col("date") < start)

    def usual(keys: list[str], name: str) -> DataFrame:
        sums = past.groupBy(*keys).agg(F.sum("cons_units").alias("u"), F.sum("cons_n").alias("n"))
        return sums.select(*keys, exact.exact_mean("u", "n").alias(name))

    by_region = bulletins.groupBy("region", "date").agg(F.avg("forecast_temperature_c").alias("_region_c"))
    by_date = bulletins.groupBy("date").agg(F.avg("forecast_temperature_c").alias("_all_c"))
    temperature = F.coalesce("_region_c", "_all_c", weather.normal_temperature("date"))
    heating = F.greatest(F.lit(weather.HEATING_BASE_C) - F.col("_c"), F.lit(0.0))
    cooling = F.greatest(F.col("_c") - F.lit(weather.COOLING_BASE_C), F.lit(0.0))
    return (
        hours.join(usual(["region", "hour"], "naive"), ["region", "hour"], "left")
        .join(usual(["hour"], "_hour"), "hour", "left")
        .join(by_region, ["region", "date"], "left")
        .join(by_date, "date", "left")
        .withColumn("_c", temperature)
        .withColumn("usual", F.coalesce("naive", "_hour", F.lit(0.0)))
        .select(
            "region", "date", "hour",
            exact.rounded_mean("cons_units", "cons_n", 4).alias("avg_consumption_kwh"),
            "naive",
            "usual",
            (F.col("usual") * cal.is_weekend("date")).alias("usual_weekend"),
            (F.col("usual") * heating).alias("usual_heating"),
            (F.col("usual") * cooling).alias("usual_cooling"),
        )
    )


def regional_load_forecast(partials: DataFrame, bulletins: DataFrame, start: str = FORECAST_FROM) -> DataFrame:
    """Mean household load per region, date and hour from ``start`` on: the
    actual value, the ``prediction``, and the ``naive`` forecast beside it.

    The naive forecast is the region's mean load at that hour before
    ``start``.  The model corrects it for weekends and for the heating and
    cooling that the forecast temperature implies; all regions share its few
    coefficients, so regions with few meters are forecast as steadily as large
    ones.  A region without history starts from the mean of all regions, and a
    missing forecast temperature is replaced by the mean of the other regions,
    or the seasonal normal.  No prediction uses its own or a later date's
    readings.  ``partials`` are clean readings per date, hour and region.
    """
    first = F.lit(start).cast("date")
    rows = _load_features(partials, bulletins, first)
    model = pm.fit_peak_model(rows.filter(F.col("date") < first), LOAD_FEATURES, "avg_consumption_kwh")
    return rows.filter(F.col("date") >= first).select(
        "region", "date", "hour", "avg_consumption_kwh",
        F.greatest(model.prediction(), F.lit(0.0)).alias("prediction"),
        "naive",
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Per region: forecast hours, and the mean absolute error of the model and
    of the naive forecast over the hours that have one."""
    actual = F.col("avg_consumption_kwh")
    both = F.col("naive").isNotNull()
    return forecast.groupBy("region").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg(F.when(both, F.abs(actual - F.col("prediction")))).alias("model_error_kwh"),
        F.avg(F.abs(actual - F.col("naive"))).alias("naive_error_kwh"),
    )


def peak_ranges(daily: DataFrame, bulletins: DataFrame, start: str = FORECAST_FROM) -> DataFrame:
    """Each day's grid peak from ``start`` on, forecast with a range that holds
    it nine times in ten.

    The model learns from the dates before ``start``.  A day's range is its
    prediction and the errors of the ERROR_DAYS dates before it, so it adapts
    when the grid changes; no forecast uses its own or a later date's readings
    or observed weather.  A missing forecast temperature is replaced by the
    seasonal normal.  ``daily`` is the daily model table; the window holds one
    row per date.
    """
    first = F.lit(start).cast("date")
    days = _days(daily, bulletins)

    def features(temperature: Column) -> dict[str, Column]:
        return {
            "heating": F.greatest(F.lit(weather.HEATING_BASE_C) - temperature, F.lit(0.0)),
            "cooling": F.greatest(temperature - F.lit(weather.COOLING_BASE_C), F.lit(0.0)),
        }

    known = days.where((F.col("date") < first) & F.col(pm.LABEL).isNotNull() & F.col("observed").isNotNull())
    model = pm.fit_peak_model(known.withColumns(features(F.col("observed"))), RANGE_FEATURES)
    expected = F.coalesce("forecast", weather.normal_temperature("date"))
    forecast = days.withColumns(features(expected)).withColumn("prediction", F.greatest(model.prediction(), F.lit(0.0)))

    before = Window.orderBy(F.unix_date("date")).rangeBetween(-ERROR_DAYS, -1)
    errors = F.percentile(F.col(pm.LABEL) - F.col("prediction"), F.array(*map(F.lit, ERROR_QUANTILES))).over(before)
    ranged = forecast.withColumn("errors", errors)
    low, high = F.coalesce(F.col("errors")[0], F.lit(0.0)), F.coalesce(F.col("errors")[1], F.lit(0.0))
    return ranged.where(F.col("date") >= first).select(
        "date",
        pm.LABEL,
        F.greatest(F.col("prediction") + F.least(low, F.lit(0.0)), F.lit(0.0)).alias("low_kwh"),
        "prediction",
        (F.col("prediction") + F.greatest(high, F.lit(0.0))).alias("high_kwh"),
    )


def range_quality(ranges: DataFrame) -> DataFrame:
    """Share of actual peaks within their range, ends included, and the ranges' mean width."""
    within = F.col(pm.LABEL).between(F.col("low_kwh"), F.col("high_kwh"))
    return ranges.agg(F.avg(within.cast("int")).alias("share_within"), F.avg(F.col("high_kwh") - F.col("low_kwh")).alias("mean_width_kwh"))
