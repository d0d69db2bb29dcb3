"""Time differences under a session zone with clock changes, text in CSV
exports, and features that cannot be told apart."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import ArithmeticException

from gridmetry.functions import calendar as cal
from gridmetry.functions import exact
from gridmetry.operators import peak_model as pm
from gridmetry.operators import quality
from gridmetry.sources.sinks import export_report, read_report


@pytest.fixture(params=["UTC", "Europe/Berlin"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_hours_are_wall_clock_hours(spark, zone):
    rows = [("2025-03-29 12:00:00", "2025-03-31 12:30:00"), ("2025-10-27 00:00:00", "2025-10-25 23:00:00")]
    frame = spark.createDataFrame(rows, "a string, b string").selectExpr("cast(a as timestamp_ntz) a", "cast(b as timestamp_ntz) b")
    assert [r[0] for r in frame.select(cal.hours_between("a", "b")).collect()] == [48.5, -25.0]


def test_gaps_across_clock_changes(spark, zone):
    for day in (datetime(2025, 3, 30), datetime(2025, 10, 26)):
        hours = [day + timedelta(hours=h) for h in range(6) if h != 2]
        frame = spark.createDataFrame([("m", str(h)) for h in hours], "meter_id string, t string")
        gaps = quality.meter_reading_gaps(frame.selectExpr("meter_id", "cast(t as timestamp_ntz) timestamp"))
        want = day + timedelta(hours=2)
        assert [(r.gap_start, r.gap_end, r.gap_hours) for r in gaps.collect()] == [(want, want, 1)]


def test_exported_text_is_kept(spark, scratch):
    rows = [(1, " Ardmere "), (2, ""), (3, None), (4, 'a "b", c')]
    frame = spark.createDataFrame(rows, "n int, region string")
    export_report(frame, f"{scratch}/report", ["n"])
    assert [tuple(r) for r in read_report(spark, f"{scratch}/report", frame.schema).collect()] == rows


def test_features_that_depend_on_each_other_are_an_error(spark):
    # Made-up days on a Monday or a Sunday: the weekday tells the weekend.
    days = [(float(i), 2.0 - i % 2, float(i % 2), 3.0 * i) for i in range(12)]
    train = spark.createDataFrame(days, "temperature double, weekday double, weekend double, peak double")
    with pytest.raises(pm.TooFewTrainingDays):
        pm.fit_peak_model(train, ["temperature", "weekday", "weekend"], "peak")


def test_too_large_measures_are_an_error(spark):
    rows = spark.createDataFrame([(1.5,), (float("nan"),), (float("inf"),), (None,)], "v double")
    assert rows.agg(exact.sum_units("v")).first()[0] == 15000
    with pytest.raises(ArithmeticException):
        spark.createDataFrame([(1e300,)], "v double").agg(exact.sum_units("v")).collect()
