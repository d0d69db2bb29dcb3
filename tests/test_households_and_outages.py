"""Jobs whose result no SQL statement gives, and small cases of the others."""

import datetime as dt
import os

from pyspark.sql import functions as F

from gridmetry import jobs
from gridmetry.operators import forecast, outages, peak_model as pm, quality, reports, sketches, versions
from gridmetry.operators.estimation import complete_series
from gridmetry.plans import households
from gridmetry.sources.tables import meters_table, readings_table, weather_table
from tests.conftest import data_root
from tests.fixtures import readings


def test_active_meters_are_counted_from_sketches(spark):
    day = dt.date(2025, 1, 1)
    # Made up: 40 days, none in the second week, each with 200 meters of which half are new.
    spans = [(day + dt.timedelta(d), 100 * d) for d in range(40) if not 7 <= d < 14]
    rows = spark.createDataFrame(spans, "day date, first int").select(
        F.col("day").cast("timestamp_ntz").alias("timestamp"), F.explode(F.transform(F.sequence("first", F.col("first") + 199), lambda m: m.cast("string"))).alias("meter_id")
    )
    got = {r.date: r for r in sketches.active_meters(sketches.daily_meter_sketches(rows.union(rows))).collect()}
    assert len(got) == 40 and got[day + dt.timedelta(13)].meters_7d == 0
    for date, found in got.items():
        for n, column in ((7, "meters_7d"), (30, "meters_30d"), (365, "meters_365d")):
            exact = len({m for d, first in spans if 0 <= (date - d).days < n for m in range(first, first + 200)})
            assert abs(found[column] - exact) <= 0.05 * exact
    assert sketches.active_meters(sketches.daily_meter_sketches(rows.where("false"))).count() == 0


def test_one_meter_is_found_without_reading_all(spark, scratch):
    table_dir = os.path.join(data_root(), "sf0.001")
    source = readings_table(spark, table_dir)
    households.land_meter_history(source, scratch)
    found = households.read_meter_history(spark, scratch, "ARD-0000000")
    assert found.exceptAll(source.where("meter_id = 'ARD-0000000'")).count() == 0 < found.count()
    folders = {os.path.basename(os.path.dirname(f)) for f in found.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len(folders) == 1 and "PartitionFilters: [isnotnull(meter_group" in plan and "EqualTo(meter_id,ARD-0000000)" in plan
    none = households.meter_data_request_run(spark, scratch, meters_table(spark, table_dir), "ard-0000000", os.path.join(scratch, "out"))
    assert none.count() == 0 and none.columns == source.columns


def test_forecast_ranges_hold_and_ignore_later_days(spark):
    for folder in ("sf0.001", "odd", "sf0.01"):
        table_dir = os.path.join(data_root(), folder)
        ranges = jobs.peak_range_forecast_run(spark, table_dir)
        assert ranges.where("low_kwh <= prediction and prediction <= high_kwh").count() == ranges.count() == 93
        assert 0.8 <= forecast.range_quality(ranges).first().share_within <= 0.98

    source, bulletins = readings_table(spark, table_dir), weather_table(spark, table_dir)
    latest = quality.valid_readings(versions.dedupe_readings(source))
    daily = pm.daily_features(reports.hourly_partials(quality.clean_readings(latest))).checkpoint()
    turn = F.lit("2025-11-10").cast("date")
    later = daily.withColumn(pm.LABEL, F.when(F.col("date") >= turn, 0.0).otherwise(F.col(pm.LABEL)))
    unseen = bulletins.withColumn("observed_temperature_c", F.when(F.col("date") < turn, F.col("observed_temperature_c")))
    columns = ["date", "low_kwh", "prediction", "high_kwh"]
    before, after = (forecast.peak_ranges(*x).where(F.col("date") <= turn).select(*columns) for x in ((daily, bulletins), (later, unseen)))
    assert sorted(before.collect()) == sorted(after.collect())


def test_gaps_are_filled_from_the_same_hour(spark):
    rows = [
        ("2025-01-01 22:00:00", "K-1", "r", 1.0, 0, "2025-01-09 00:00:00"),
        ("2025-01-02 01:00:00", "K-1", "r", 5.0, 0, "2025-01-09 00:00:00"),
        ("2025-01-04 22:00:00", "K-1", "r", 4.0, 0, "2025-01-09 00:00:00"),
        ("2025-01-03 22:00:00", "K-1", "r", 9.0, 1, "2025-01-09 00:00:00"),
    ]
    got = {str(r.timestamp)[5:13]: (r.consumption_kwh, r.status) for r in complete_series(readings(spark, rows + rows)).collect()}
    assert len(got) == 73 and sum(s == "missing" for _, s in got.values()) == 66
    assert [got[f"01-0{d} 22"] for d in (1, 2, 3, 4)] == [(1.0, "measured"), (2.0, "estimated"), (3.0, "estimated"), (4.0, "measured")]
    assert [got[f"01-0{d} 01"] for d in (2, 3, 4)] == [(5.0, "measured"), (5.0, "estimated"), (5.0, "estimated")]


def test_one_broken_meter_is_no_outage(spark):
    hours = [f"2025-01-0{1 + h // 24} {h % 24:02d}:00:00" for h in range(20, 30)]
    # Made up: K-1 is out for nine hours, K-2 with it from 23:00 to 01:00.
    out = {"K-1": hours[1:], "K-2": hours[3:6], "K-3": [], "L-1": hours[1:]}
    rows = [(h, m, "r", 1.0, int(h in gone), "2025-01-09 00:00:00") for m, gone in out.items() for h in hours]
    (event,) = outages.outage_events(readings(spark, rows)).collect()
    assert (event.region_code, str(event.start_hour), str(event.end_hour)) == ("K", hours[3], hours[5])
    assert (event.hours, event.max_meters_out, event.lost_readings) == (3, 2, 6)
