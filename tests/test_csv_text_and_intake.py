"""Text survives CSV files both ways, and damaged records are kept."""

import os
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from gridmetry.operators.versions import latest_versions
from gridmetry.plans.intake import damaged_csv_intake_run, read_good_records
from gridmetry.plans.upsert import landed_readings, upsert_into_landed
from gridmetry.schema import MEASURED_COLUMNS
from gridmetry.sources.csv_readings import read_readings, write_readings_csv
from gridmetry.sources.sinks import export_report, land_readings, read_report
from tests.fixtures import readings

# Made-up names that CSV files easily damage.
ODD_TEXT = [None, "", " Ardmere ", "\t", "a\nb", "a\r\nb", "\r", "\n", '"', '""', "a\\", '\\"', "\\N", "x,y", 'x"y', "#", "'", "é"]


def test_reports_keep_text(spark, scratch):
    rows = [(a, i, b) for i, (a, b) in enumerate(product(ODD_TEXT, repeat=2))]
    report = spark.createDataFrame(rows, "region string, hour int, note string")
    path = os.path.join(scratch, "report")
    export_report(report, path, ["hour"])
    assert sorted(read_report(spark, path, report.schema).collect(), key=lambda r: r.hour) == report.collect()


def test_readings_files_keep_text(spark, scratch):
    rows = [(f"2025-01-01 {i % 24:02d}:00:00", a, b, 1.5, 0, "2025-01-02 00:00:00") for i, (a, b) in enumerate(product(ODD_TEXT, repeat=2))]
    src = readings(spark, rows).select(*MEASURED_COLUMNS)
    write_readings_csv(src.repartition(3), os.path.join(scratch, "csv"))
    back = read_readings(spark, os.path.join(scratch, "csv"))
    assert back.exceptAll(src).count() == src.exceptAll(back).count() == 0


# Made-up records, damaged on purpose for the test.
GOOD = ['2025-01-03 08:00:00,"A-1","north\nwest",1.5,0.5,0.0,230.0,2.0,0', "2025-01-03 09:00:00,,,,,,,,"]
BAD = {
    '2025-01-03 08:00:00,"A-1","north"': "fields",
    '2025-01-03 08:00:00,"A-1","a ""b""\nc",1,2,3,4,5,0,9': "fields",
    '2025-01-03 08:00:00,"A-1","a\nb",1,2,n/a,4,5,0': "type",
    "yesterday,A-1,north,1,2,3,4,5,0": "type",
    "2025-01-03 08:00:00,A-1,north,1,2,3,4,5,0.5": "type",
}


def test_damaged_records_are_kept_and_good_ones_landed(spark, scratch):
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(source)
    for name, end in (("a.csv", "\n"), ("b.csv", "\r\n")):
        with open(os.path.join(source, name), "w", newline="") as f:
            f.write(end.join([",".join(MEASURED_COLUMNS), *BAD, *GOOD]))
    for _ in range(2):  # a rerun replaces the earlier result
        got = damaged_csv_intake_run(spark, source, out).collect()
    assert sorted(map(tuple, got)) == sorted([*BAD.items()] * 2)
    good = read_good_records(spark, out)
    assert good.columns == MEASURED_COLUMNS and sorted(r.region or "" for r in good.collect()) == ["", "", "north\nwest", "north\nwest"]


def test_intake_fails_on_a_reordered_header(spark, scratch):
    with open(os.path.join(scratch, "a.csv"), "w") as f:
        f.write(",".join(reversed(MEASURED_COLUMNS)) + "\n" + GOOD[1] + "\n")
    with pytest.raises((Py4JJavaError, PySparkException)):
        damaged_csv_intake_run(spark, os.path.join(scratch, "a.csv"), os.path.join(scratch, "out"))


def test_upsert_keeps_readings_without_a_timestamp(spark, scratch):
    landed = readings(spark, [(None, "A-1", "north", 1.0, 0, "2025-01-02 00:00:00"), ("2025-01-01 08:00:00", "A-1", "north", 1.0, 0, "2025-01-02 00:00:00")])
    batch = readings(spark, [(None, "B-1", "north", 2.0, 0, "2025-01-03 00:00:00")])
    land_readings(landed, scratch)
    for _ in range(2):
        upsert_into_landed(spark, scratch, batch)
    want = latest_versions(landed.union(batch)).collect()
    assert sorted(map(str, landed_readings(spark, scratch).collect())) == sorted(map(str, want)) and len(want) == 3
