"""Data-quality partitions and audits of the readings table.

A reading is *clean* when ``fault_flag`` is exactly 0 and *quarantined* when
it is exactly 1.  A null or unknown flag puts a row in neither partition: such
rows are reported by :func:`invalid_readings` instead.  Partitions follow the
meter's own flag; :func:`detect_faults` looks for faults without it.  Nothing
here imputes or re-labels readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmetry.functions import calendar as cal
from gridmetry.functions import exact
from gridmetry.operators.versions import latest_versions
from gridmetry.schema import FLAG_FAULTY, FLAG_GOOD, MEASURED_COLUMNS

# Nominal voltage band, inclusive.
VOLTAGE_LOW_V = 225.0
VOLTAGE_HIGH_V = 235.0

# A reading is late when it arrives more than two days after its hour.
LATE_AFTER_HOURS = 48.0

# A reading this many times a meter's usual load at that hour is a spike.
SPIKE_FACTOR = 3


def clean_readings(readings: DataFrame) -> DataFrame:
    """Readings fit for analytics: fault_flag == 0.  Repeats stay repeated."""
    return readings.filter(F.col("fault_flag") == FLAG_GOOD)


def quarantine_readings(readings: DataFrame) -> DataFrame:
    """Readings flagged faulty (fault_flag == 1), set aside for maintenance."""
    return readings.filter(F.col("fault_flag") == FLAG_FAULTY)


def invalid_reason(columns: list[str] | None = None):
    """Comma-joined names of null measured fields, then 'unknown_fault_flag'.

    Empty string for a valid row.
    """
    cols = columns or MEASURED_COLUMNS
    parts = [F.when(F.col(c).isNull(), F.lit(c)) for c in cols]
    flag = F.col("fault_flag")
    parts.append(
        F.when(flag.isNotNull() & ~flag.isin(FLAG_GOOD, FLAG_FAULTY), F.lit("unknown_fault_flag"))
    )
    return F.concat_ws(",", *parts)


def is_valid():
    """True when no measured field is null and the flag is 0 or 1."""
    cond = F.col("fault_flag").isin(FLAG_GOOD, FLAG_FAULTY)
    for c in MEASURED_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def invalid_readings(readings: DataFrame) -> DataFrame:
    """Rows that break the schema, with a ``reason``; valid rows are absent."""
    return readings.withColumn("reason", invalid_reason()).filter(F.col("reason") != "")


def valid_readings(readings: DataFrame) -> DataFrame:
    """Rows with every measured field present and a known flag."""
    return readings.filter(is_valid())


def row_count(readings: DataFrame) -> DataFrame:
    """One row: the number of loaded readings."""
    return readings.agg(F.count(F.lit(1)).alias("row_count"))


def fault_summary(readings: DataFrame) -> DataFrame:
    """Total rows, rows flagged faulty, and their share (null for no rows).

    One pass over the table instead of one count per partition.
    """
    return readings.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("fault_flag") == FLAG_FAULTY).alias("faulty_rows"),
    ).withColumn(
        "fault_rate", F.try_divide(F.col("faulty_rows"), F.col("total_rows")).cast("double")
    )


def meter_fault_rate(readings: DataFrame) -> DataFrame:
    """Per meter: rows, faulty rows and their share, for maintenance planning."""
    return readings.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("fault_flag") == FLAG_FAULTY).alias("faulty_rows"),
    ).withColumn("fault_rate", (F.col("faulty_rows") / F.col("rows")).cast("double"))


def top_faulty_meters(readings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` meters with most faulty rows; ties go to the smaller meter_id.

    ``orderBy().limit()`` plans as a per-partition top-n merged once, so no
    task ever holds more than ``n`` rows per partition.
    """
    top = (
        quarantine_readings(readings)
        .groupBy("meter_id")
        .agg(F.count(F.lit(1)).alias("faulty_rows"))
        .orderBy(F.col("faulty_rows").desc(), F.col("meter_id").asc())
        .limit(n)
    )
    w = Window.orderBy(F.col("faulty_rows").desc(), F.col("meter_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "meter_id", "faulty_rows")


def voltage_excursions(
    readings: DataFrame, low: float = VOLTAGE_LOW_V, high: float = VOLTAGE_HIGH_V
) -> DataFrame:
    """Meter-days with at least one voltage outside [low, high].

    Every row counts, whatever its flag; a null voltage is neither in nor out.
    """
    v = F.col("voltage_v")
    return (
        readings.groupBy("meter_id", cal.date_of("timestamp").alias("date"))
        .agg(
            F.count_if((v < low) | (v > high)).alias("excursions"),
            F.min(v).alias("min_voltage_v"),
            F.max(v).alias("max_voltage_v"),
        )
        .filter(F.col("excursions") > 0)
    )


def late_arrival_report(readings: DataFrame, late_after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Per reading date: rows, late rows (delay > 48 h), their share, worst delay."""
    delay = cal.hours_between("timestamp", "received_at")
    return (
        readings.select(cal.date_of("timestamp").alias("date"), delay.alias("delay"))
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay") > late_after_hours).alias("late_rows"),
            F.max("delay").alias("max_delay_hours"),
        )
        .select(
            "date",
            "rows",
            "late_rows",
            (F.col("late_rows") / F.col("rows")).cast("double").alias("late_share"),
            "max_delay_hours",
        )
    )


def missing_hours(readings: DataFrame) -> DataFrame:
    """Meter-days that reported, but not all 24 hours.

    Distinct hours are the set bits of a 24-bit mask OR-ed over the day's
    rows: one hash aggregation, combined map-side, however many copies a
    meter sends.
    """
    bit = F.call_function("shiftleft", F.lit(1), cal.hour_of("timestamp"))
    return (
        readings.groupBy("meter_id", cal.date_of("timestamp").alias("date"))
        .agg(F.bit_count(F.bit_or(bit)).cast("int").alias("distinct_hours"))
        .withColumn("missing_hours", (F.lit(24) - F.col("distinct_hours")).cast("int"))
        .filter(F.col("missing_hours") > 0)
    )


def meter_reading_gaps(readings: DataFrame) -> DataFrame:
    """Runs of missing hours between consecutive readings of each meter.

    The window is partitioned by meter over its distinct timestamps, so a task
    holds at most one meter's reading hours (bounded by the calendar span,
    not by how many rows or copies the meter sent).
    """
    ts = readings.select("meter_id", "timestamp").distinct()
    w = Window.partitionBy("meter_id").orderBy("timestamp")
    prev = ts.withColumn("prev", F.lag("timestamp").over(w))
    gap = F.floor(cal.hours_between("prev", "timestamp"))
    return (
        prev.filter(F.col("prev").isNotNull() & (gap > 1))
        .select(
            "meter_id",
            (F.col("prev") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
            (F.col("timestamp") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
            (gap - 1).cast("long").alias("gap_hours"),
        )
    )


def detect_faults(readings: DataFrame, spike_factor: int = SPIKE_FACTOR) -> DataFrame:
    """Dropouts and spikes judged by each meter's own habits, not by its flag.

    A meter's usual load at an hour of day is the lower median of its latest
    readings at that hour.  Where that is above 0, a reading of 0 is a dropout
    and one of at least ``spike_factor`` times the usual load a spike.  The
    window holds one meter's readings of one hour of day: one row per date,
    since versions are resolved first.
    """
    latest = latest_versions(readings).filter(F.col("consumption_kwh").isNotNull())
    same_hour = Window.partitionBy("meter_id", cal.hour_of("timestamp"))
    # The lower median is the smallest value that half of all values do not exceed.
    usual = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY consumption_kwh)").over(same_hour)
    kind = F.when(F.col("consumption_kwh") == 0, "dropout").when(
        exact.units("consumption_kwh") >= exact.units("usual_kwh") * spike_factor, "spike"
    )
    return (
        latest.select("meter_id", "timestamp", "consumption_kwh", usual.alias("usual_kwh"), "fault_flag")
        .filter(F.col("usual_kwh") > 0)
        .select("meter_id", "timestamp", kind.alias("kind"), "consumption_kwh", "usual_kwh", "fault_flag")
        .filter(F.col("kind").isNotNull())
    )
