"""Expected values on the ten-row edge fixture."""

import datetime as dt

from gridmetry.operators import enrich, peak_model as pm, quality, reports
from tests.fixtures import edge_readings

D3, D4, D5, D6 = (dt.date(2025, 1, d) for d in (3, 4, 5, 6))


def test_quality_counts(spark):
    r = edge_readings(spark)
    assert quality.clean_readings(r).count() == 6
    assert quality.quarantine_readings(r).count() == 2
    inv = quality.invalid_readings(r).select("reason").collect()
    assert sorted(x.reason for x in inv) == ["fault_flag", "unknown_fault_flag"]
    s = quality.fault_summary(r).first()
    assert (s.total_rows, s.faulty_rows, s.fault_rate) == (10, 2, 0.2)


def test_empty_table_has_null_fault_rate(spark):
    r = edge_readings(spark).limit(0)
    s = quality.fault_summary(r).first()
    assert (s.total_rows, s.faulty_rows, s.fault_rate) == (0, 0, None)


def test_calendar_sunday_is_one(spark):
    cal = enrich.with_calendar(edge_readings(spark)).select("date", "day_of_week", "is_weekend").distinct()
    got = {r.date: (r.day_of_week, r.is_weekend) for r in cal.collect()}
    assert got == {D3: (6, 0), D4: (7, 1), D5: (1, 1), D6: (2, 0)}


def test_calendar_ignores_session_time_zone(spark):
    r = edge_readings(spark)
    base = sorted(enrich.with_calendar(r).select("hour", "date").collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        assert sorted(enrich.with_calendar(r).select("hour", "date").collect()) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_daily_peaks(spark):
    clean = quality.clean_readings(edge_readings(spark))
    peaks = {r.date: (r.hour, r.total_grid_load_kwh) for r in reports.peak_demand_per_day(reports.hourly_grid_load(clean)).collect()}
    assert peaks == {D3: (8, 2.5), D4: (8, 1.0), D6: (19, 3.0)}


def test_summary_rounds_half_up(spark):
    clean = quality.clean_readings(edge_readings(spark))
    row = reports.daily_region_summary(clean).filter("date = DATE'2025-01-04' AND region = 'north'").first()
    assert (row.total_consumption_kwh, row.avg_consumption_kwh, row.peak_meter_consumption_kwh) == (2.01, 1.0025, 1.004)


def test_hourly_profile(spark):
    clean = quality.clean_readings(edge_readings(spark))
    got = {(r.region, r.hour): r.avg_consumption_kwh for r in reports.hourly_load_profile(clean).collect()}
    assert got[("north", 8)] == 1.0005
    assert got[("north", 19)] == 2.0013
    assert got[("south", 8)] == 1.5


def test_daily_totals_and_rolling_rows(spark):
    clean = quality.clean_readings(edge_readings(spark))
    totals = reports.daily_totals(clean)
    assert [r.total_consumption_kwh for r in totals.orderBy("date").collect()] == [4.5, 2.01, 3.0]
    rolled = reports.rolling_daily_mean(totals, 2).orderBy("date").collect()
    assert [round(r.rolling_2d, 10) for r in rolled] == [4.5, 3.255, 2.505]


def test_temperature_modes(spark):
    clean = quality.clean_readings(edge_readings(spark))
    mean = pm.daily_rollup(clean, "mean").filter("date = DATE'2025-01-03'").first().temperature_c
    first = pm.daily_rollup(clean, "first").filter("date = DATE'2025-01-03'").first().temperature_c
    assert (mean, first) == (3.0, 2.0)


def test_region_profile_pivot_round_trips(spark):
    clean = quality.clean_readings(edge_readings(spark))
    wide = reports.region_profile_pivot(clean)
    assert wide.columns == ["region", *(f"h{h:02d}" for h in range(24))]
    back = {(r.region, h): r[f"h{h:02d}"] for r in wide.collect() for h in range(24) if r[f"h{h:02d}"] is not None}
    profile = {(r.region, r.hour): r.avg_consumption_kwh for r in reports.hourly_load_profile(clean).collect()}
    assert back == profile


def test_peak_share_sums_to_one_on_edge_days(spark):
    clean = quality.clean_readings(edge_readings(spark))
    rows = reports.peak_share_by_region(clean).collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r.date, []).append(r.share_of_peak)
    assert by_day[D3] and abs(sum(by_day[D3]) - 1.0) < 1e-3
