"""Small tables built by the tests.  All meter ids, regions and values are
made up for the tests."""

from __future__ import annotations

import datetime as dt

from gridmetry.schema import METERS_SCHEMA, READINGS_SCHEMA

T0 = dt.datetime(2025, 1, 10)


def _ts(s: str | None) -> dt.datetime | None:
    return s and dt.datetime.fromisoformat(s)


# timestamp, meter, region, consumption, solar, ev, voltage, temperature, flag
EDGE_ROWS = [
    ("2025-01-03 08:00:00", "A-1", "north", 1.0, 0.5, 0.0, 230.0, 2.0, 0),
    ("2025-01-03 19:00:00", "A-1", "north", 2.0, 0.0, 3.0, 231.0, 2.0, 0),
    ("2025-01-03 08:00:00", "B-1", "south", 1.5, 0.0, 0.0, 229.0, 5.0, 0),
    ("2025-01-03 19:00:00", "B-1", "south", 9.0, 0.0, 0.0, 228.0, 5.0, 1),
    ("2025-01-04 08:00:00", "A-1", "north", 1.001, 0.0, 0.0, 230.0, -1.0, 0),
    ("2025-01-04 19:00:00", "A-1", "north", 1.004, 0.0, 0.0, 230.0, -1.0, 0),
    ("2025-01-05 19:00:00", "A-1", "north", 0.0, 0.0, 0.0, 230.0, 0.0, 1),
    ("2025-01-06 19:00:00", "A-1", "north", 3.0, 0.0, 0.0, 230.0, 1.0, 0),
    ("2025-01-06 20:00:00", "A-1", "north", 7.0, 0.0, 0.0, 230.0, 1.0, None),
    ("2025-01-06 21:00:00", "A-1", "north", 7.0, 0.0, 0.0, 230.0, 1.0, 2),
]


def edge_readings(spark):
    """Ten readings covering ties, half-up rounding, unknown flags and a day
    with only a faulty reading; each received a day after its hour."""
    rows = [(_ts(r[0]),) + r[1:] + (_ts(r[0]) + dt.timedelta(days=1),) for r in EDGE_ROWS]
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def readings(spark, rows):
    """Readings from tuples (timestamp str, meter, region, consumption, flag,
    received str); other measures get fixed valid values."""
    data = [
        (_ts(t), m, reg, c, 0.0, 0.0, 230.0, 10.0, f, _ts(rx)) for t, m, reg, c, f, rx in rows
    ]
    return spark.createDataFrame(data, READINGS_SCHEMA)


def meters(spark, rows):
    """Registry rows (meter, region, has_solar, has_ev, contract_kw, updated str)."""
    data = [(m, reg, s, e, kw, dt.date(2020, 1, 1), _ts(u), None) for m, reg, s, e, kw, u in rows]
    return spark.createDataFrame(data, METERS_SCHEMA)
