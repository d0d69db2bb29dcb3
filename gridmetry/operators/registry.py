"""Meter registry and region list: current records, orphans, spares, and the
registry attributes in force at each reading.

The registry keeps one row per saved version of a meter record; the version
with the greatest ``updated_at`` is current.  Region names typed by
installers are matched to the canonical region list ignoring case, outer
white space and Unicode composition.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetry.functions import calendar as cal
from gridmetry.functions import exact
from gridmetry.operators.quality import clean_readings
from gridmetry.operators.versions import latest_versions


def region_match_key(name: Column) -> Column:
    """A region name without regard to case, outer white space and Unicode
    composition.  Spark has no Unicode normalisation, so this is an Arrow
    function; use it on distinct spellings."""

    @F.pandas_udf("string")
    def key(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.strip().str.casefold().str.normalize("NFC")

    return key(name)


def region_code() -> Column:
    """Region code of a meter: its serial number up to the first dash."""
    return F.substring_index("meter_id", "-", 1).alias("region_code")


def current_meters(meters: DataFrame) -> DataFrame:
    """The current version of each meter record (greatest updated_at)."""
    return latest_versions(meters, key=["meter_id"], order_col="updated_at")


def region_spellings(typed: DataFrame, grid_regions: DataFrame, col: str = "region") -> DataFrame:
    """Map each distinct typed spelling of a region to its canonical name.

    Names are compared on distinct spellings only (a few dozen); callers join
    on the exact spelling, which Spark can broadcast by size.  Each spelling
    has one row: should two canonical names compare equal, the smaller wins.
    """
    spellings = typed.select(F.col(col).alias("_typed")).where("_typed is not null").distinct()
    canon = grid_regions.groupBy(region_match_key(F.col("region")).alias("_key")).agg(
        F.min("region").alias("region_canonical")
    )
    keyed = spellings.withColumn("_key", region_match_key(F.col("_typed")))
    return keyed.join(canon, "_key").select("_typed", "region_canonical")


def latest_meter_record(meters: DataFrame, grid_regions: DataFrame) -> DataFrame:
    """Current record of each meter plus ``region_canonical`` from the region
    list (null when the stored region is null or matches no region)."""
    cur = current_meters(meters)
    mapping = region_spellings(meters, grid_regions)
    joined = cur.join(mapping, cur["region"] == mapping["_typed"], "left")
    return joined.select(*cur.columns, "region_canonical")


def orphan_readings(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Meters that send readings but have no registry row (exact meter_id).

    Readings are reduced to one row per meter before the anti-join, so the
    join moves per-meter rows, not readings.
    """
    per_meter = readings.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    known = meters.select("meter_id").distinct()
    return per_meter.join(known, "meter_id", "left_anti")


def meters_without_readings(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Registered meters that never sent a reading, with their current
    installation date and record time."""
    cur = current_meters(meters).select("meter_id", "installed_on", "updated_at")
    reporting = readings.select("meter_id").distinct()
    return cur.join(reporting, "meter_id", "left_anti")


def meter_validity(meters: DataFrame, attributes: tuple[str, ...] = ("has_solar", "has_ev", "contract_kw")) -> DataFrame:
    """Registry versions as validity intervals [valid_from, valid_to).

    Copies of a version collapse first; ``valid_to`` is the next version's
    ``updated_at`` (null for the current one).  The window is per meter, and a
    meter has only a handful of versions.
    """
    attrs = meters.select("meter_id", "updated_at", *attributes)
    versions = latest_versions(attrs, key=["meter_id", "updated_at"], order_col="updated_at")
    w = Window.partitionBy("meter_id").orderBy("updated_at")
    return versions.select(
        "meter_id",
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"),
        *attributes,
    )


def registry_history(meters: DataFrame, grid_regions: DataFrame) -> DataFrame:
    """Every version of every meter record once, with its period of validity
    [valid_from, valid_to) and its canonical region (null when none matches)."""
    attributes = ("has_solar", "has_ev", "contract_kw", "installed_on", "install_note")
    history = meter_validity(meters, ("region", *attributes))
    mapping = region_spellings(meters, grid_regions)
    return history.join(mapping, history["region"] == mapping["_typed"], "left").select(
        "meter_id", "valid_from", "valid_to", F.col("region_canonical").alias("region"), *attributes
    )


def readings_with_meter(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Each reading with has_solar, has_ev and contract_kw of the registry
    version in force at its timestamp (the latest version saved at or before
    it); null when none was in force or the meter is unregistered.

    An as-of join expressed as an equi-join on meter_id with an interval
    condition: every reading matches at most one validity interval, so the
    join never multiplies rows and repeats stay repeated.
    """
    v = meter_validity(meters).alias("v")
    r = readings.alias("r")
    cond = (
        (F.col("r.meter_id") == F.col("v.meter_id"))
        & (F.col("v.valid_from") <= F.col("r.timestamp"))
        & (F.col("v.valid_to").isNull() | (F.col("r.timestamp") < F.col("v.valid_to")))
    )
    joined = r.join(v, cond, "left")
    return joined.select(
        *[F.col(f"r.{c}") for c in readings.columns],
        F.col("v.has_solar"),
        F.col("v.has_ev"),
        F.col("v.contract_kw"),
    )


def operator_daily_summary(readings: DataFrame, grid_regions: DataFrame) -> DataFrame:
    """Per (network operator, date): clean consumption (2 dp), distinct
    meters and distinct regions.  A reading belongs to the operator of the
    region whose name equals its region exactly; others are left out.

    Readings are first reduced to (date, region, meter) partial sums; the
    region list join and the distinct counts then run on that small table.
    """
    clean = clean_readings(readings).filter(F.col("region").isNotNull())
    per_meter = clean.groupBy(cal.date_of("timestamp").alias("date"), "region", "meter_id").agg(
        exact.sum_units("consumption_kwh").alias("u")
    )
    ops = grid_regions.select("region", "operator_name")
    joined = per_meter.join(ops, "region", "inner")
    g = joined.groupBy("operator_name", "date").agg(
        F.sum("u").alias("u"),
        F.count_distinct("meter_id").alias("meters"),
        # The region list bounds this set; a second distinct count would repeat every row.
        F.size(F.collect_set("region")).cast("long").alias("regions"),
    )
    return g.select(
        "operator_name",
        "date",
        exact.rounded_sum("u", 2).alias("total_consumption_kwh"),
        "meters",
        "regions",
    )


def contract_overload_hours(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Hours in which consumption plus EV charging exceeded the contracted
    capacity in force, by the latest version of each reading if it is good.

    The energy of an hour is its mean power.  Values are compared as decimals,
    so a load of exactly the contracted capacity is no overload.  A reading
    with a null part, or without a contract in force, is left out.
    """
    columns = ["meter_id", "timestamp", "region", "consumption_kwh", "ev_charging_kwh", "fault_flag", "received_at"]
    clean = clean_readings(latest_versions(readings.select(*columns)))

    def exactly(c: str) -> Column:
        return F.col(c).cast("decimal(24,10)")

    load = exactly("consumption_kwh") + exactly("ev_charging_kwh")
    excess = F.col("_load") - exactly("contract_kw")
    return (
        readings_with_meter(clean.withColumn("_load", load), meters)
        .where(excess > 0)
        .select(
            "meter_id",
            "timestamp",
            "region",
            F.col("_load").cast("double").alias("load_kw"),
            "contract_kw",
            excess.cast("double").alias("excess_kw"),
        )
    )


def meter_day_completeness(readings: DataFrame, meters: DataFrame, grid_regions: DataFrame) -> DataFrame:
    """Per region and date, registered meters and those that delivered all 24
    hours, for every date from the first to the last reading.

    A date takes the registry as of 00:00.  Registered meters are a running sum
    of registrations and removals per region, so meters are never multiplied
    by dates.
    """
    # Two values: the calendar that the result covers.
    first, last = readings.agg(F.min(cal.date_of("timestamp")), F.max(cal.date_of("timestamp"))).first()
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")

    mapping = region_spellings(meters, grid_regions)
    versions = meter_validity(meters, ("region",)).where("valid_from is not null")
    versions = versions.join(mapping, versions["region"] == mapping["_typed"], "left").select(
        "meter_id", "valid_from", "valid_to", F.col("region_canonical").alias("region")
    )

    def first_midnight(c: str) -> Column:
        date = cal.date_of(c)
        return F.greatest(F.when(F.col(c) > date.cast("timestamp_ntz"), F.date_add(date, 1)).otherwise(date), first)

    def rows(df: DataFrame, date: Column, change: int = 0, complete: int = 0) -> DataFrame:
        return df.select("region", date.alias("date"), F.lit(change).alias("change"), F.lit(complete).alias("complete"))

    all_hours = F.bit_or(F.call_function("shiftleft", F.lit(1), cal.hour_of("timestamp"))) == (1 << 24) - 1
    full_days = (
        readings.groupBy("meter_id", cal.date_of("timestamp").alias("day")).agg(all_hours.alias("_full")).where("_full")
    )
    midnight = F.col("day").cast("timestamp_ntz")
    in_force = (F.col("valid_from") <= midnight) & (F.col("valid_to").isNull() | (F.col("valid_to") > midnight))
    complete = full_days.join(versions, "meter_id").where(in_force)

    changes = (
        rows(versions, first_midnight("valid_from"), change=1)
        .unionByName(rows(versions.where("valid_to is not null"), first_midnight("valid_to"), change=-1))
        .unionByName(rows(complete, F.col("day"), complete=1))
        .unionByName(rows(versions.select("region").distinct(), F.explode(F.sequence(first, last))))
        .where(F.col("date") <= last)
    )
    per_day = changes.groupBy("region", "date").agg(F.sum("change").alias("change"), F.sum("complete").alias("complete_meters"))
    so_far = Window.partitionBy("region").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return (
        per_day.withColumn("registered_meters", F.sum("change").over(so_far))
        .where("registered_meters > 0")
        .select(
            "region",
            "date",
            "registered_meters",
            "complete_meters",
            (F.col("complete_meters") / F.col("registered_meters")).alias("complete_share"),
        )
    )


def registry_mismatches(readings: DataFrame, meters: DataFrame, least_days: int = 7) -> DataFrame:
    """Registry records that their meter's good readings contradict.

    An asset, solar or ev, is ``unregistered`` when the record in force denies
    it but energy was measured, and ``unseen`` when the record has it but
    ``least_days`` or more dates with readings show none.  Energy is summed per
    record and date first, so a record counts each date once.
    """
    columns = ["meter_id", "timestamp", "solar_generation_kwh", "ev_charging_kwh", "fault_flag", "received_at"]
    good = clean_readings(latest_versions(readings.select(*columns)))
    records = meter_validity(meters, ("has_solar", "has_ev")).withColumnRenamed("meter_id", "_meter")
    in_force = (
        (F.col("meter_id") == F.col("_meter"))
        & (F.col("valid_from") <= F.col("timestamp"))
        & (F.col("valid_to").isNull() | (F.col("timestamp") < F.col("valid_to")))
    )
    record = ["meter_id", "valid_from", "has_solar", "has_ev"]
    energy = {"solar": "solar_generation_kwh", "ev": "ev_charging_kwh"}
    per_day = good.join(records, in_force).groupBy(*record, cal.date_of("timestamp")).agg(
        *[F.coalesce(exact.sum_units(c), F.lit(0)).alias(asset) for asset, c in energy.items()]
    )
    seen = per_day.groupBy(*record).agg(F.count(F.lit(1)).alias("days"), *[F.sum(a).alias(a) for a in energy])
    assets = F.array(*[F.struct(F.lit(a).alias("asset"), F.col(f"has_{a}").alias("has"), F.col(a).alias("units")) for a in energy])
    conflict = F.when(~F.col("a.has") & (F.col("a.units") > 0), "unregistered").when(
        F.col("a.has") & (F.col("a.units") == 0) & (F.col("days") >= least_days), "unseen"
    )
    return (
        seen.withColumn("a", F.explode(assets))
        .select("meter_id", "valid_from", "a.asset", conflict.alias("conflict"), "days", exact.units_to_double("a.units").alias("observed_kwh"))
        .where("conflict is not null")
    )
