"""Monthly billing quantities, and how reports change after they are issued."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetry.functions import calendar as cal
from gridmetry.functions import exact
from gridmetry.operators.versions import latest_versions
from gridmetry.schema import FLAG_GOOD, READING_KEY


def monthly_billing(readings: DataFrame) -> DataFrame:
    """Per meter and month: energy taken from and fed into the grid.

    Each hour is netted on its own: consumption plus EV charging minus solar
    output.  An hour whose latest version is faulty or lacks one of the three
    measures is not billable, and counts among the month's missing hours.
    """
    net = (
        exact.units("consumption_kwh") + exact.units("ev_charging_kwh") - exact.units("solar_generation_kwh")
    )
    hours = latest_versions(readings).select(
        "meter_id",
        F.trunc(cal.date_of("timestamp"), "month").alias("month"),
        F.when(F.col("fault_flag") == FLAG_GOOD, net).alias("net"),
    )
    billed = hours.groupBy("meter_id", "month").agg(
        F.sum(F.greatest(F.col("net"), F.lit(0))).alias("import"),
        F.sum(F.greatest(-F.col("net"), F.lit(0))).alias("export"),
        F.count("net").alias("billable_hours"),
    )
    month_hours = F.dayofmonth(F.last_day("month")).cast("long") * 24
    return billed.select(
        "meter_id",
        "month",
        exact.units_to_double("import").alias("import_kwh"),
        exact.units_to_double("export").alias("export_kwh"),
        "billable_hours",
        (month_hours - F.col("billable_hours")).alias("missing_hours"),
    )


def report_restatement(readings: DataFrame, report_after_hours: int = 36) -> DataFrame:
    """Each day's regional consumption as first reported and as it stands now.

    The first report is made ``report_after_hours`` after the day began (noon
    of the next day) from the rows received by then; the final one from all
    rows.  Both take the latest version of each reading.  One aggregation per
    reading, combined before the shuffle, finds both versions.
    """
    day = cal.date_of("timestamp")
    issued = day.cast("timestamp_ntz") + F.expr(f"INTERVAL '{report_after_hours}' HOUR")
    version = F.struct("received_at", "fault_flag", "region", exact.units("consumption_kwh").alias("units"))
    both = readings.groupBy(*READING_KEY).agg(
        F.max(F.when(F.col("received_at") <= issued, version)).alias("first"), F.max(version).alias("final")
    )

    def part(report: str) -> Column:
        counted = F.when(F.col(report)["fault_flag"] == FLAG_GOOD, F.coalesce(F.col(report)["units"], F.lit(0)))
        zero = F.lit(0).cast("long")
        return F.struct(
            F.col(report)["region"].alias("region"),
            (counted if report == "first" else F.when(counted.isNotNull(), zero)).alias("first"),
            (counted if report == "final" else F.when(counted.isNotNull(), zero)).alias("final"),
        )

    sums = (
        both.select(day.alias("date"), F.explode(F.array(part("first"), part("final"))).alias("p"))
        .filter(F.col("p.first").isNotNull())
        .groupBy("date", F.col("p.region").alias("region"))
        .agg(F.sum("p.first").alias("first"), F.sum("p.final").alias("final"))
        .select("date", "region", exact.rounded_units("first", 2).alias("first"), exact.rounded_units("final", 2).alias("final"))
    )
    return sums.select(
        "date",
        "region",
        exact.cents_to_double("first").alias("first_kwh"),
        exact.cents_to_double("final").alias("final_kwh"),
        exact.cents_to_double(F.col("final") - F.col("first")).alias("change_kwh"),
    )
