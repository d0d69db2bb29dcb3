"""Registry lookups, latest versions and upserts on rows built by the test."""

import unicodedata

from pyspark.sql import functions as F

from gridmetry.operators import registry, versions
from gridmetry.schema import GRID_REGIONS_SCHEMA
from tests.fixtures import meters, readings


def _regions(spark):
    rows = [
        ("LND", "Lindenhöhe", "rural", "Op A", 50.0, 10.0, 100),
        ("ARD", "Ardmere", "urban", "Op B", 51.0, 11.0, 200),
    ]
    return spark.createDataFrame(rows, GRID_REGIONS_SCHEMA)


def test_region_match_ignores_case_space_and_composition(spark):
    decomposed = unicodedata.normalize("NFD", "Lindenhöhe")
    m = meters(
        spark,
        [
            ("K-101", decomposed, True, False, 5.0, "2025-01-01 00:00:00"),
            ("K-102", "  ARDMERE ", False, False, 5.0, "2025-01-01 00:00:00"),
            ("K-103", "lindenhöhe", False, True, 5.0, "2025-01-01 00:00:00"),
            ("K-104", None, False, False, 5.0, "2025-01-01 00:00:00"),
            ("K-105", "Ardmore", False, False, 5.0, "2025-01-01 00:00:00"),
            ("K-106", "\tArdmere\n", False, False, 5.0, "2025-01-01 00:00:00"),
        ],
    )
    got = {r.meter_id: r.region_canonical for r in registry.latest_meter_record(m, _regions(spark)).collect()}
    assert got == {"K-101": "Lindenhöhe", "K-102": "Ardmere", "K-103": "Lindenhöhe", "K-104": None, "K-105": None, "K-106": "Ardmere"}


def test_latest_meter_record_takes_newest_version(spark):
    m = meters(
        spark,
        [
            ("K-101", "Ardmere", False, False, 5.0, "2025-01-01 00:00:00"),
            ("K-101", "Ardmere", True, False, 7.0, "2025-06-01 00:00:00"),
            ("K-101", "Ardmere", True, False, 7.0, "2025-06-01 00:00:00"),
        ],
    )
    rows = registry.latest_meter_record(m, _regions(spark)).collect()
    assert len(rows) == 1 and rows[0].contract_kw == 7.0 and rows[0].has_solar is True


def test_readings_get_version_in_force(spark):
    m = meters(
        spark,
        [
            ("K-101", "Ardmere", False, False, 5.0, "2025-03-01 00:00:00"),
            ("K-101", "Ardmere", True, False, 7.0, "2025-06-01 00:00:00"),
        ],
    )
    r = readings(
        spark,
        [
            ("2025-02-01 10:00:00", "K-101", "Ardmere", 1.0, 0, "2025-02-02 00:00:00"),
            ("2025-03-01 00:00:00", "K-101", "Ardmere", 1.0, 0, "2025-03-02 00:00:00"),
            ("2025-05-31 23:00:00", "K-101", "Ardmere", 1.0, 0, "2025-06-01 00:00:00"),
            ("2025-05-31 23:00:00", "K-101", "Ardmere", 1.0, 0, "2025-06-01 00:00:00"),
            ("2025-07-01 10:00:00", "K-101", "Ardmere", 1.0, 0, "2025-07-02 00:00:00"),
            ("2025-07-01 10:00:00", "K-109", "Ardmere", 1.0, 0, "2025-07-02 00:00:00"),
        ],
    )
    got = sorted((str(x.timestamp), x.meter_id, x.contract_kw) for x in registry.readings_with_meter(r, m).collect())
    assert got == [
        ("2025-02-01 10:00:00", "K-101", None),
        ("2025-03-01 00:00:00", "K-101", 5.0),
        ("2025-05-31 23:00:00", "K-101", 5.0),
        ("2025-05-31 23:00:00", "K-101", 5.0),
        ("2025-07-01 10:00:00", "K-101", 7.0),
        ("2025-07-01 10:00:00", "K-109", None),
    ]


def test_orphans_and_spares(spark):
    m = meters(spark, [("K-101", "Ardmere", False, False, 5.0, "2025-01-01 00:00:00"),
                       ("K-102", "Ardmere", False, False, 5.0, "2025-01-01 00:00:00")])
    r = readings(spark, [("2025-01-01 10:00:00", "K-101", "Ardmere", 1.0, 0, "2025-01-02 00:00:00"),
                         ("2025-01-01 10:00:00", "k-101", "Ardmere", 1.0, 0, "2025-01-02 00:00:00")])
    assert [x.meter_id for x in registry.orphan_readings(r, m).collect()] == ["k-101"]
    assert [x.meter_id for x in registry.meters_without_readings(r, m).collect()] == ["K-102"]


def test_upsert_latest_arrival_wins_and_is_idempotent(spark):
    base = readings(spark, [
        ("2025-01-01 10:00:00", "K-101", "Ardmere", 1.0, 0, "2025-01-02 00:00:00"),
        ("2025-01-01 11:00:00", "K-101", "Ardmere", 2.0, 1, "2025-01-02 00:00:00"),
    ])
    batch = readings(spark, [
        ("2025-01-01 11:00:00", "K-101", "Ardmere", 2.5, 0, "2025-01-20 00:00:00"),
        ("2025-01-01 11:00:00", "K-101", "Ardmere", 2.5, 0, "2025-01-20 00:00:00"),
        ("2025-01-01 10:00:00", "K-101", "Ardmere", 9.0, 0, "2025-01-01 12:00:00"),
        ("2025-01-01 12:00:00", "K-101", "Ardmere", 3.0, 0, "2025-01-02 00:00:00"),
    ])
    once = versions.upsert_readings(base, batch)
    twice = versions.upsert_readings(once, batch)
    want = [(10, 1.0), (11, 2.5), (12, 3.0)]
    for df in (once, twice):
        got = sorted((x.timestamp.hour, x.consumption_kwh) for x in df.collect())
        assert got == want


def test_region_spellings_ignore_case_space_and_composition_only(spark):
    # Made-up spellings: only the first three are the same name.
    typed = [" lindenhöhe ", "LINDENHÖHE", "Lindenhöhe", "Linden­höhe", "Ｌindenhöhe", None]
    names = spark.createDataFrame([(t,) for t in typed], "region string")
    regions = spark.createDataFrame([("Lindenhöhe",), ("LINDENHÖHE",)], "region string")
    got = {r._typed: r.region_canonical for r in registry.region_spellings(names, regions).collect()}
    assert got == {t: "LINDENHÖHE" for t in typed[:3]}
