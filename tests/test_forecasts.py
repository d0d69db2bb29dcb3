"""The regional load forecast beats the naive one and looks at no later day."""

import os

import pytest
from pyspark.sql import functions as F

from gridmetry.operators import forecast, quality, reports, versions
from gridmetry.sources.tables import readings_table, weather_table
from tests.conftest import data_root


def _forecast(readings, bulletins):
    latest = quality.valid_readings(versions.dedupe_readings(readings))
    partials = reports.hourly_partials(quality.clean_readings(latest)).checkpoint()
    return forecast.regional_load_forecast(partials, bulletins)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_forecast_beats_the_naive_one(spark, folder):
    table_dir = os.path.join(data_root(), folder)
    out = _forecast(readings_table(spark, table_dir), weather_table(spark, table_dir)).checkpoint()
    assert out.filter("prediction is null or prediction < 0 or avg_consumption_kwh is null").count() == 0
    actual = F.col("avg_consumption_kwh")
    model, naive = (
        out.filter("naive is not null").agg(F.avg(F.abs(actual - F.col("prediction"))), F.avg(F.abs(actual - F.col("naive")))).first()
    )
    assert model < naive


def test_later_readings_and_weather_do_not_change_predictions(spark):
    table_dir = os.path.join(data_root(), "sf0.001")
    readings, bulletins = readings_table(spark, table_dir), weather_table(spark, table_dir)
    later = F.col("timestamp") >= F.lit("2025-11-01").cast("timestamp_ntz")
    changed = readings.withColumn("consumption_kwh", F.when(later, F.col("consumption_kwh") * 2).otherwise(F.col("consumption_kwh")))
    observed = bulletins.withColumn("observed_temperature_c", F.when(F.col("date") < "2025-11-01", F.col("observed_temperature_c")))
    keys = ["region", "date", "hour"]
    before = {tuple(r[k] for k in keys): r.prediction for r in _forecast(readings, bulletins).collect()}
    after = {tuple(r[k] for k in keys): r.prediction for r in _forecast(changed, observed).collect()}
    assert before.keys() == after.keys()
    assert all(abs(before[k] - after[k]) < 1e-9 for k in before)
