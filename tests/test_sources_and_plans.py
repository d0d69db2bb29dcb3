"""CSV reading, landing round trips and physical plan properties."""

import gzip
import os

import pytest
from pyspark.sql import functions as F
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from gridmetry.operators import quality, reports
from gridmetry.plans.batch import csv_batch_run
from gridmetry.plans.ingest import ingest_readings
from gridmetry.sources.csv_readings import read_readings, write_readings_csv
from gridmetry.sources.sinks import export_report, land_readings, read_landed, read_report
from gridmetry.sources.tables import SchemaMismatch, check_schema, readings_table
from gridmetry.schema import MEASURED_COLUMNS, READINGS_SCHEMA
from tests.conftest import data_root
from tests.fixtures import edge_readings

HEADER = ",".join(MEASURED_COLUMNS)


def _write(path, text, gz=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    if gz:
        with gzip.open(path, "wt") as f:
            f.write(text)
    else:
        with open(path, "w") as f:
            f.write(text)


def test_csv_round_trip_keeps_every_row(spark, scratch):
    src = edge_readings(spark).select(*MEASURED_COLUMNS)
    path = os.path.join(scratch, "csv")
    write_readings_csv(src, path)
    back = read_readings(spark, path)
    assert sorted(back.collect()) == sorted(src.collect())


def test_csv_unparsable_field_becomes_null(spark, scratch):
    path = os.path.join(scratch, "bad", "a.csv.gz")
    _write(path, HEADER + "\n2025-01-03 08:00:00,A-1,north,abc,0.5,0.0,230.0,2.0,0\n", gz=True)
    row = read_readings(spark, os.path.dirname(path)).first()
    assert row.consumption_kwh is None and row.meter_id == "A-1"


def test_csv_reordered_header_fails(spark, scratch):
    cols = MEASURED_COLUMNS[:]
    cols[3], cols[4] = cols[4], cols[3]
    path = os.path.join(scratch, "reordered", "a.csv")
    _write(path, ",".join(cols) + "\n2025-01-03 08:00:00,A-1,north,0.5,1.0,0.0,230.0,2.0,0\n")
    with pytest.raises((Py4JJavaError, PySparkException)):
        read_readings(spark, os.path.dirname(path)).collect()


def test_missing_column_fails_check(spark):
    df = edge_readings(spark).drop("voltage_v")
    with pytest.raises(SchemaMismatch):
        check_schema(df, READINGS_SCHEMA, "readings")


def test_landing_round_trip_and_partition_pruning(spark, scratch):
    src = readings_table(spark, os.path.join(data_root(), "sf0.001"))
    path = os.path.join(scratch, "landed")
    land_readings(src, path)
    land_readings(src, path)  # replacing the previous copy
    back = read_landed(spark, path)
    assert back.count() == src.count()
    day = back.agg(F.min("date")).first()[0]
    one_day = back.filter(F.col("date") == F.lit(day))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    assert one_day.count() == src.filter(F.to_date("timestamp") == F.lit(day)).count() > 0
    files = {r.f for r in one_day.select(F.input_file_name().alias("f")).distinct().collect()}
    assert files and all(f"date={day.isoformat()}" in f for f in files)


def test_export_is_ordered_with_header(spark, scratch):
    clean = quality.clean_readings(readings_table(spark, os.path.join(data_root(), "sf0.001")))
    profile = reports.hourly_load_profile(clean)
    path = os.path.join(scratch, "profile")
    export_report(profile, path, ["region", "hour"])
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    lines = []
    for f in files:
        with open(os.path.join(path, f)) as fh:
            text = fh.read().splitlines()
        assert text[0] == "region,hour,avg_consumption_kwh"
        lines += text[1:]
    keys = [(l.split(",")[0], int(l.split(",")[1])) for l in lines]
    assert keys == sorted(keys)
    assert read_report(spark, path, profile.schema).count() == profile.count()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_push_filters_and_prune_columns(spark):
    r = readings_table(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(reports.hourly_grid_load(quality.clean_readings(r)))
    assert "PushedFilters: [IsNotNull(fault_flag), EqualTo(fault_flag,0)]" in plan
    assert "ReadSchema: struct<timestamp:timestamp_ntz,region:string,consumption_kwh:double" not in plan
    assert "ReadSchema: struct<timestamp:timestamp_ntz,consumption_kwh:double,fault_flag:int>" in plan
    for p in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert p not in plan


def test_peak_plan_limits_window_groups(spark):
    r = readings_table(spark, os.path.join(data_root(), "sf0.001"))
    peaks = reports.peak_demand_per_day(reports.hourly_grid_load(quality.clean_readings(r)))
    peaks.collect()
    assert "WindowGroupLimit" in _plan(peaks)


def test_ingest_resolution_takes_one_shuffle(spark):
    from gridmetry.plans.ingest import resolve_by_date

    r = readings_table(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(resolve_by_date(r))
    assert plan.count("Exchange") == 1
    assert "rangepartitioning(date" in plan


def test_daily_model_table_scans_readings_once(spark):
    from gridmetry.operators import peak_model as pm

    r = readings_table(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(pm.daily_features(quality.clean_readings(r)))
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan


def test_ingest_writes_landed_quarantine_and_invalid(spark, scratch):
    src = edge_readings(spark)
    result = ingest_readings(src.unionByName(src), scratch)
    landed = read_landed(spark, result.landed_path).select(*src.columns)
    assert sorted(landed.collect()) == sorted(src.where("fault_flag in (0, 1)").collect())
    quarantine = spark.read.parquet(result.quarantine_path)
    assert sorted(quarantine.collect()) == sorted(src.where("fault_flag = 1").collect())
    invalid = spark.read.parquet(result.invalid_path)
    assert sorted(r.reason for r in invalid.collect()) == ["fault_flag", "unknown_fault_flag"]
    assert (result.total_rows, result.faulty_rows, result.invalid_rows) == (20, 2, 2)


def test_ingest_of_nothing_valid_lands_an_empty_table(spark, scratch):
    result = ingest_readings(edge_readings(spark).where("fault_flag = 2"), scratch)
    assert read_landed(spark, result.landed_path).count() == 0 and result.invalid_rows == 1


def test_batch_from_gzip_csv_writes_what_the_reports_give(spark, scratch):
    src = readings_table(spark, os.path.join(data_root(), "sf0.001"))
    write_readings_csv(src.select(*MEASURED_COLUMNS).repartition(3), os.path.join(scratch, "csv"))
    out = os.path.join(scratch, "out")
    got = {r.output: r for r in csv_batch_run(spark, os.path.join(scratch, "csv"), out).collect()}
    clean = quality.clean_readings(src)
    reports_in_order = {
        "daily_region_summary": (reports.daily_region_summary(clean), ["date", "region"]),
        "hourly_load_profile": (reports.hourly_load_profile(clean), ["region", "hour"]),
        "peak_demand_per_day": (reports.peak_demand_per_day(reports.hourly_grid_load(clean)), ["date"]),
    }
    for name, (want, order) in reports_in_order.items():
        written = read_report(spark, os.path.join(out, name), want.schema)
        assert written.coalesce(1).collect() == want.orderBy(*order).collect()
        assert got[name].rows == want.count()
    assert got["quarantine"].rows == src.where("fault_flag = 1").count()
    assert len(got) == 7 and all(r.rows > 0 and r.control_total is not None for r in got.values())
