"""Runs that write forecasts, bills and the registry history."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from gridmetry.operators import forecast
from gridmetry.operators import peak_model as pm
from gridmetry.operators.billing import monthly_billing
from gridmetry.operators.registry import registry_history
from gridmetry.session import cut_lineage
from gridmetry.sources.sinks import export_report, read_report, write_table


def day_ahead_peak_run(partials: DataFrame, bulletins: DataFrame, out_dir: str) -> DataFrame:
    """Forecast the grid's daily peak from the calendar and the weather forecast.

    Writes ``peak_forecast`` (CSV by date) and ``model_metrics``, whose errors
    are those of the forecast days that have readings; returns the forecast.
    """
    daily = cut_lineage(pm.daily_features(partials))
    train, ahead = forecast.day_ahead_days(daily, bulletins)
    model = pm.fit_peak_model(train, forecast.PEAK_FEATURES)
    predicted = pm.predict_peak(model, ahead)
    path = os.path.join(out_dir, "peak_forecast")
    export_report(predicted, path, ["date"])
    known = ahead.filter(ahead[pm.LABEL].isNotNull())
    write_table(pm.model_report(model, known), os.path.join(out_dir, "model_metrics"))
    return read_report(partials.sparkSession, path, predicted.schema)


def peak_range_forecast_run(partials: DataFrame, bulletins: DataFrame, out_dir: str) -> DataFrame:
    """Forecast the grid's daily peak with its range; writes ``peak_ranges`` (CSV
    by date) and ``range_quality``, and returns the forecast."""
    daily = cut_lineage(pm.daily_features(partials))
    ranges = forecast.peak_ranges(daily, bulletins)
    path = os.path.join(out_dir, "peak_ranges")
    export_report(ranges, path, ["date"])
    written = read_report(partials.sparkSession, path, ranges.schema)
    write_table(forecast.range_quality(written), os.path.join(out_dir, "range_quality"))
    return written


def regional_load_forecast_run(partials: DataFrame, bulletins: DataFrame, out_dir: str) -> DataFrame:
    """Forecast each region's hourly load; writes ``load_forecast`` and, per
    region, ``forecast_errors`` of the model and of the naive forecast."""
    spark = partials.sparkSession
    path = os.path.join(out_dir, "load_forecast")
    write_table(forecast.regional_load_forecast(partials, bulletins), path)
    written = spark.read.parquet(path)
    write_table(forecast.forecast_errors(written), os.path.join(out_dir, "forecast_errors"))
    return written.drop("naive")


def monthly_billing_run(readings: DataFrame, path: str) -> DataFrame:
    """Write the billing table, a folder per month, replacing the earlier result."""
    bills = monthly_billing(readings)
    write_table(bills.hint("rebalance", "month"), path, ["month"])
    return readings.sparkSession.read.schema(bills.schema).parquet(path).select(*bills.columns)


def registry_history_load(meters: DataFrame, grid_regions: DataFrame, path: str) -> DataFrame:
    """Write the registry's history table, replacing the previous copy."""
    write_table(registry_history(meters, grid_regions), path)
    return meters.sparkSession.read.parquet(path)
