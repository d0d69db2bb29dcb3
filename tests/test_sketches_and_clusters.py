"""Approximate aggregates against exact answers; clustering on made-up
load shapes."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from gridmetry.operators import profiles, sketches
from gridmetry.operators.quality import clean_readings
from gridmetry.schema import READINGS_SCHEMA
from gridmetry.sources.tables import readings_table
from tests.conftest import data_root


def test_quantiles_within_rank_tolerance(spark):
    r = readings_table(spark, os.path.join(data_root(), "odd"))
    got = {x.region: x for x in sketches.approx_consumption_quantiles(r).collect()}
    vals = (
        clean_readings(r).filter(F.col("consumption_kwh").isNotNull())
        .groupBy("region").agg(F.sort_array(F.collect_list("consumption_kwh")).alias("v")).collect()
    )
    for row in vals:
        v, g = row.v, got[row.region]
        n = len(v)
        assert g.n == n
        for q, est in ((0.5, g.p50), (0.95, g.p95), (0.99, g.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_distinct_meters_within_five_percent(spark):
    r = readings_table(spark, os.path.join(data_root(), "sf0.01"))
    got = sketches.approx_distinct_meters(r).alias("a")
    exact = r.groupBy(F.to_date("timestamp").alias("date")).agg(F.count_distinct("meter_id").alias("m"), F.count(F.lit(1)).alias("n"))
    j = got.join(exact, "date").collect()
    assert j and all(abs(x.meters - x.m) <= 0.05 * x.m and x.rows == x.n for x in j)


def test_clusters_separate_made_up_shapes(spark):
    # Made-up meters: half peak in the morning, half in the evening.
    rows = []
    for m in range(8):
        peak = 8 if m < 4 else 19
        for day in range(3):
            for h in range(24):
                ts = dt.datetime(2025, 1, 1 + day, h)
                kwh = 0.2 + (2.0 if abs(h - peak) <= 1 else 0.0) + 0.01 * m
                rows.append((ts, f"X-{m}", "Ardmere", kwh, 0.0, 0.0, 230.0, 5.0, 0, ts + dt.timedelta(hours=3)))
    df = spark.createDataFrame(rows, READINGS_SCHEMA)
    got = {r.meter_id: (r.cluster, r.peak_hour) for r in profiles.meter_profile_clusters(df, k=2).collect()}
    morning = {got[f"X-{m}"][0] for m in range(4)}
    evening = {got[f"X-{m}"][0] for m in range(4, 8)}
    assert len(morning) == 1 and len(evening) == 1 and morning != evening
    # Hours 7-9 tie on the morning meters; the earliest is reported.
    assert {got[f"X-{m}"][1] for m in range(4)} == {7}
    assert {got[f"X-{m}"][1] for m in range(4, 8)} == {18}


def test_clusters_do_not_depend_on_partitioning(spark):
    r = readings_table(spark, os.path.join(data_root(), "sf0.01"))
    once = profiles.meter_profile_clusters(r.repartition(3)).select("meter_id", "cluster").collect()
    again = profiles.meter_profile_clusters(r.repartition(11, "timestamp")).select("meter_id", "cluster").collect()
    assert sorted(once) == sorted(again)
