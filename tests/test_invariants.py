"""Results do not depend on partitioning or row order; splits are disjoint
and complete; each daily peak is the day's largest hourly load."""

import os

from pyspark.sql import functions as F

from gridmetry.operators import peak_model as pm
from gridmetry.operators import quality, reports
from gridmetry.sources.tables import readings_table
from tests.conftest import data_root


def _readings(spark):
    return readings_table(spark, os.path.join(data_root(), "odd"))


def test_reports_ignore_partitioning_and_order(spark):
    r = _readings(spark)
    shuffled = r.repartition(13, "received_at").sortWithinPartitions(F.rand(7))
    for build in (reports.daily_region_summary, reports.hourly_load_profile, reports.daily_totals, reports.load_factor):
        a = sorted(map(tuple, build(quality.clean_readings(r)).collect()), key=repr)
        b = sorted(map(tuple, build(quality.clean_readings(shuffled)).collect()), key=repr)
        assert a == b


def test_daily_totals_from_summary_equal_from_readings(spark):
    clean = quality.clean_readings(_readings(spark))
    a = sorted(map(tuple, reports.daily_totals(clean).collect()), key=repr)
    b = sorted(map(tuple, reports.daily_totals(reports.daily_region_summary(clean)).collect()), key=repr)
    assert a == b


def test_peak_is_the_largest_hourly_load(spark):
    clean = quality.clean_readings(_readings(spark))
    grid = reports.hourly_grid_load(clean)
    peaks = reports.peak_demand_per_day(grid)
    top = grid.groupBy("date").agg(F.max("total_grid_load_kwh").alias("m"))
    bad = peaks.join(top, "date").filter(~F.col("total_grid_load_kwh").eqNullSafe(F.col("m")))
    assert bad.count() == 0
    assert peaks.count() == grid.select("date").distinct().count()


def test_splits_are_disjoint_and_complete(spark):
    daily = pm.daily_features(quality.clean_readings(_readings(spark)))
    for method in ("hash", "random"):
        s = pm.split_days(daily, method=method)
        assert s.count() == daily.count()
        assert s.select("date").distinct().count() == daily.count()
        assert set(r.split for r in s.select("split").distinct().collect()) == {"train", "test"}


def test_reports_accept_empty_input(spark):
    empty = quality.clean_readings(_readings(spark)).limit(0)
    builders = [
        reports.daily_region_summary, reports.hourly_load_profile, reports.hourly_grid_load,
        reports.daily_totals, reports.load_factor, reports.consumption_rollup,
        reports.monthly_region_summary, reports.meter_daily_load, reports.region_peak_per_day,
        reports.day_over_day_change, reports.rolling_region_7d, reports.peak_share_by_region,
        pm.daily_features,
    ]
    for build in builders:
        assert build(empty).count() == 0, build.__name__
