"""Stream jobs on a feed the test writes: out-of-order corrections, repeats,
and a restart half way."""

import os

import pytest

from gridmetry.operators import quality, reports, versions
from gridmetry.plans.ingest import ingest_readings
from gridmetry.sources.sinks import read_landed
from gridmetry.streaming import changes, jobs, silence, tables
from gridmetry.streaming.tables import read_maintained
from tests.fixtures import readings

# (timestamp, meter, region, consumption, flag, received) in arrival files.
FILES = [
    [
        ("2025-01-01 10:00:00", "K-101", "Ardmere", 1.0, 0, "2025-01-02 01:00:00"),
        ("2025-01-01 10:00:00", "K-102", "Ardmere", 2.0, 0, "2025-01-02 01:00:00"),
        ("2025-01-01 11:00:00", "K-101", "Ardmere", 5.0, 1, "2025-01-02 01:00:00"),
    ],
    [
        # a repeat, and the fault at 11:00 corrected to a good reading
        ("2025-01-01 10:00:00", "K-101", "Ardmere", 1.0, 0, "2025-01-02 01:00:00"),
        ("2025-01-01 11:00:00", "K-101", "Ardmere", 1.5, 0, "2025-01-09 00:00:00"),
        ("2025-01-02 10:00:00", "K-101", None, 4.0, 0, "2025-01-03 01:00:00"),
    ],
    [
        # an older version arriving after its correction changes nothing
        ("2025-01-01 11:00:00", "K-101", "Ardmere", 7.0, 1, "2025-01-05 00:00:00"),
        # K-102's 10:00 value corrected downwards: the day's peak changes hour
        ("2025-01-01 10:00:00", "K-102", "Ardmere", 0.25, 0, "2025-01-10 00:00:00"),
    ],
]


def _write_file(spark, folder, i, rows):
    readings(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"f{i}"))


def _all_rows(spark):
    return readings(spark, [r for f in FILES for r in f])


def test_hourly_grid_load_retracts_superseded_versions(spark, scratch):
    feed = os.path.join(scratch, "feed")
    root = os.path.join(scratch, "grid")
    _write_file(spark, feed, 0, FILES[0])
    jobs.maintain_readings(spark, os.path.join(feed, "*"), root, ("hourly_grid_load",))
    first = {(r.hour): r.total_grid_load_kwh for r in read_maintained(spark, root, "hourly_grid_load").collect()}
    assert first == {10: 3.0}
    for i in (1, 2):
        _write_file(spark, feed, i, FILES[i])
        jobs.maintain_readings(spark, os.path.join(feed, "*"), root, ("hourly_grid_load",))
    got = sorted((str(r.date), r.hour, r.total_grid_load_kwh) for r in read_maintained(spark, root, "hourly_grid_load").collect())
    clean = quality.clean_readings(versions.latest_versions(_all_rows(spark)))
    want = sorted((str(r.date), r.hour, r.total_grid_load_kwh) for r in reports.hourly_grid_load(clean).collect())
    assert got == want == [("2025-01-01", 10, 1.25), ("2025-01-01", 11, 1.5), ("2025-01-02", 10, 4.0)]
    peaks = {str(r.date): r.hour for r in jobs.peak_demand_result(spark, root).collect()}
    assert peaks == {"2025-01-01": 11, "2025-01-02": 10}


def test_summary_and_fault_streams_match_batch(spark, scratch):
    feed = os.path.join(scratch, "feed")
    for i, rows in enumerate(FILES):
        _write_file(spark, feed, i, rows)
    root = os.path.join(scratch, "tables")
    names = ("daily_region_summary", "fault_counts")
    jobs.maintain_readings(spark, os.path.join(feed, "*"), root, names, max_files_per_trigger=1)
    latest = versions.latest_versions(_all_rows(spark))
    want = sorted(reports.daily_region_summary(quality.clean_readings(latest)).collect())
    got = sorted(read_maintained(spark, root, "daily_region_summary").collect())
    assert got == want
    # The only fault was corrected, so its date is emptied.
    assert read_maintained(spark, root, "fault_counts").count() == 0
    assert read_maintained(spark, root, "quarantine").count() == 0


def test_ingest_stream_lands_latest_valid_versions(spark, scratch):
    feed = os.path.join(scratch, "feed")
    for i, rows in enumerate(FILES):
        _write_file(spark, feed, i, rows)
    root = os.path.join(scratch, "ingest")
    jobs.maintain_readings(spark, os.path.join(feed, "*"), root, max_files_per_trigger=1)
    landed = sorted((r.meter_id, str(r.timestamp), r.consumption_kwh) for r in read_maintained(spark, root, "landed").collect())
    assert landed == [
        ("K-101", "2025-01-01 10:00:00", 1.0),
        ("K-101", "2025-01-01 11:00:00", 1.5),
        ("K-102", "2025-01-01 10:00:00", 0.25),
    ]
    invalid = read_maintained(spark, root, "invalid").select("reason").collect()
    assert [r.reason for r in invalid] == ["region"]


def test_late_arrivals_count_every_row(spark, scratch):
    feed = os.path.join(scratch, "feed")
    for i, rows in enumerate(FILES):
        _write_file(spark, feed, i, rows)
    root = os.path.join(scratch, "late")
    jobs.late_arrivals_stream(spark, os.path.join(feed, "*"), root, max_files_per_trigger=1)
    got = sorted((str(r.arrival_date), r.rows, r.late_rows) for r in jobs.late_arrivals_result(spark, root).collect())
    assert got == [
        ("2025-01-02", 4, 0),
        ("2025-01-03", 1, 0),
        ("2025-01-05", 1, 1),
        ("2025-01-09", 1, 1),
        ("2025-01-10", 1, 1),
    ]


def test_stream_and_batch_land_the_same_not_a_number(spark, scratch):
    rows = [
        ("2025-01-01 10:00:00", "K-101", "Ardmere", float("nan"), 0, "2025-01-02 01:00:00"),
        ("2025-01-01 11:00:00", "K-101", "Ardmere", 1.0, 0, "2025-01-02 01:00:00"),
        (None, "K-101", "Ardmere", 1.0, 0, "2025-01-02 01:00:00"),
    ]
    feed, root = os.path.join(scratch, "feed"), os.path.join(scratch, "tables")
    _write_file(spark, feed, 0, rows)
    jobs.maintain_readings(spark, os.path.join(feed, "*"), root)
    batch = ingest_readings(readings(spark, rows), os.path.join(scratch, "batch"))
    columns = ("meter_id", "timestamp", "consumption_kwh")
    streamed = read_maintained(spark, root, "landed").select(*columns).collect()
    landed = read_landed(spark, batch.landed_path).select(*columns).collect()
    assert sorted(map(str, streamed)) == sorted(map(str, landed)) and len(streamed) == 2
    assert [r.reason for r in read_maintained(spark, root, "invalid").collect()] == ["timestamp"]


def test_replay_after_a_failure_between_tables(spark, scratch, monkeypatch):
    root = os.path.join(scratch, "tables")
    first, second = readings(spark, FILES[0]), readings(spark, FILES[1] + FILES[2])
    tables.apply_batch(first, 0, root, ("hourly_grid_load",))
    write, calls = tables.write_part, []

    def fail_on_third_table(rows, root, name, *rest):
        calls.append(name)
        if len(calls) == 3:
            raise OSError("made up for the test")
        write(rows, root, name, *rest)

    monkeypatch.setattr(tables, "write_part", fail_on_third_table)
    with pytest.raises(OSError):
        tables.apply_batch(second, 1, root, ("hourly_grid_load",))
    monkeypatch.undo()
    for _ in range(2):
        tables.apply_batch(second, 1, root, ("hourly_grid_load",))
    clean = quality.clean_readings(versions.latest_versions(_all_rows(spark)))
    want = sorted(reports.hourly_grid_load(clean).collect())
    assert sorted(read_maintained(spark, root, "hourly_grid_load").collect()) == want


def test_consumption_changes_resume_and_add_up(spark, scratch):
    feed, root = os.path.join(scratch, "feed"), os.path.join(scratch, "changes")
    for i, rows in enumerate(FILES):
        _write_file(spark, feed, i, rows)
        changes.consumption_changes_stream(spark, os.path.join(feed, "*"), root)
    got = changes.consumption_changes(spark, root).collect()
    assert sorted((str(r.arrival_date), str(r.date), r.region, r.change_kwh) for r in got if r.region) == [
        ("2025-01-02", "2025-01-01", "Ardmere", 3.0),
        ("2025-01-09", "2025-01-01", "Ardmere", 1.5),
        ("2025-01-10", "2025-01-01", "Ardmere", -1.75),
    ]
    assert [(str(r.arrival_date), r.change_kwh) for r in got if r.region is None] == [("2025-01-03", 4.0)]


def test_consumption_changes_hold_versions_on_disk_and_count_copies_once(spark, scratch):
    feed, root = os.path.join(scratch, "feed"), os.path.join(scratch, "changes")
    first = ("2025-01-01 10:00:00", "K-101", "Ardmere", 1.0, 0, "2025-01-02 01:00:00")
    moved = ("2025-01-01 10:00:00", "K-101", "Wrenfold", 3.0, 0, "2025-01-04 01:00:00")
    same_time = ("2025-01-01 11:00:00", "K-101", "Ardmere", 5.0, 0, "2025-01-02 01:00:00")
    for i, rows in enumerate([[first, first], [first, same_time, moved, moved], [moved]]):
        _write_file(spark, feed, i, rows)
        changes.consumption_changes_stream(spark, os.path.join(feed, "*"), root)
    got = changes.consumption_changes(spark, root).collect()
    assert sorted((str(r.arrival_date), r.region, r.change_kwh) for r in got) == [
        ("2025-01-02", "Ardmere", 6.0),
        ("2025-01-04", "Ardmere", -1.0),
        ("2025-01-04", "Wrenfold", 3.0),
    ]
    state = [f for _, _, files in os.walk(os.path.join(root, "_checkpoint", "state")) for f in files]
    assert any(f.endswith(".zip") for f in state)


def test_silences_are_seen_while_they_last(spark, scratch):
    def messages(*days):
        return [("2025-01-01 10:00:00", m, "r", 1.0, 0, f"2025-01-{d:02d} 01:00:00") for m, d in days]

    feed, root = os.path.join(scratch, "feed"), os.path.join(scratch, "silence")
    seen = []
    for i, rows in enumerate([messages(("A", 1), ("B", 1), ("B", 1), ("B", 3)), messages(("B", 5)), messages(("A", 9), ("B", 6))]):
        _write_file(spark, feed, i, rows)
        silence.silent_meters_stream(spark, os.path.join(feed, "*"), root)
        rows = silence.silent_meters(spark, root).collect()
        seen.append(sorted((r.meter_id, r.silent_from.day, r.silent_until and r.silent_until.day) for r in rows))
    assert seen == [[], [("A", 1, None)], [("A", 1, 9), ("B", 6, None)]]


def test_a_late_reading_writes_little(spark, scratch):
    days = [(f"2025-01-{d:02d} {h:02d}:00:00", f"K-{m}", "r", 1.0, 0, "2025-02-01 00:00:00") for d in range(1, 29) for h in range(24) for m in range(20)]
    tables.apply_batch(readings(spark, days), 0, scratch, ("hourly_grid_load",))
    late = readings(spark, [("2025-01-05 10:00:00", "K-3", "r", 5.0, 0, "2025-02-02 00:00:00")])
    tables.apply_batch(late, 1, scratch, ("hourly_grid_load",))
    written = {name: spark.read.parquet(os.path.join(scratch, name, "batch_id=1")).count() for name in ("versions", "hourly_grid_load", "dates")}
    assert written == {"versions": 1, "hourly_grid_load": 24, "dates": 1}
    loads = {(r.date.day, r.hour): r.total_grid_load_kwh for r in read_maintained(spark, scratch, "hourly_grid_load").collect()}
    assert len(loads) == 28 * 24 and loads.pop((5, 10)) == 24.0 and set(loads.values()) == {20.0}
    assert read_maintained(spark, scratch, "landed").count() == len(days)
