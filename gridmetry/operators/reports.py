"""Load reports over clean readings.

All reports share one shape of work: project each clean reading to *partials*
(exact 1e-4 unit sums, non-null counts and maxima), aggregate the partials to
the report's grain, and only then round.  Because partials are additive, the
same report functions accept either raw clean readings or partials that were
already aggregated to a finer grain, e.g. the ``(date, hour, region)`` rollup
that the batch pipeline computes once and reuses for every report
(:func:`hourly_partials`).  Means are never averaged from averages and nothing
is rounded before the last step.

"Grid load" is household consumption only: EV charging is not added and
rooftop solar is not subtracted.  Faulty readings are dropped, not imputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetry.functions import calendar as cal
from gridmetry.functions import exact
from gridmetry.functions import weather

# Additive partial measures: name -> how partials combine.
_SUMS = [
    "cons_units", "cons_n", "solar_units", "solar_n", "ev_units", "ev_n",
    "temp_units", "temp_n", "rows",
]
_MAXES = ["cons_max"]
PARTIAL_COLUMNS = _SUMS + _MAXES


def _present(c: str) -> Column:
    """1 when the measure has a value that enters the sums, else 0."""
    return F.when(exact.units(c).isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long")


def reading_partials(clean: DataFrame) -> DataFrame:
    """Project clean readings to dimensions plus one-row partials (no shuffle)."""
    if "cons_units" in clean.columns:
        return clean
    return clean.select(
        cal.date_of("timestamp").alias("date"),
        cal.hour_of("timestamp").alias("hour"),
        F.col("region"),
        F.col("meter_id"),
        exact.units("consumption_kwh").alias("cons_units"),
        _present("consumption_kwh").alias("cons_n"),
        F.col("consumption_kwh").alias("cons_max"),
        exact.units("solar_generation_kwh").alias("solar_units"),
        _present("solar_generation_kwh").alias("solar_n"),
        exact.units("ev_charging_kwh").alias("ev_units"),
        _present("ev_charging_kwh").alias("ev_n"),
        exact.units("temperature_c").alias("temp_units"),
        _present("temperature_c").alias("temp_n"),
        F.lit(1).cast("long").alias("rows"),
    )


def combine_partials(parts: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Aggregate partials to ``keys``; sums of all-null inputs stay null."""
    aggs = [F.sum(c).alias(c) for c in _SUMS] + [F.max(c).alias(c) for c in _MAXES]
    return parts.groupBy(*keys).agg(*aggs)


def _at_grain(clean: DataFrame, keys: list[str | Column]) -> DataFrame:
    return combine_partials(reading_partials(clean), keys)


def hourly_partials(clean: DataFrame) -> DataFrame:
    """Clean readings reduced once to (date, hour, region) partials.

    At most 24 rows per region per day whatever the number of meters, so it is
    safe to persist and reuse for every report of a batch run.
    """
    return _at_grain(clean, ["date", "hour", "region"])


# ----------------------------------------------------------------- summaries


def daily_region_summary(clean: DataFrame) -> DataFrame:
    """Per (date, region): consumption total (2 dp), mean (4 dp) and largest
    reading; solar and EV totals (2 dp); mean temperature (2 dp)."""
    g = _at_grain(clean, ["date", "region"])
    return g.select(
        "date",
        "region",
        exact.rounded_sum("cons_units", 2).alias("total_consumption_kwh"),
        exact.rounded_mean("cons_units", "cons_n", 4).alias("avg_consumption_kwh"),
        F.col("cons_max").alias("peak_meter_consumption_kwh"),
        exact.rounded_sum("solar_units", 2).alias("total_solar_kwh"),
        exact.rounded_sum("ev_units", 2).alias("total_ev_kwh"),
        exact.rounded_mean("temp_units", "temp_n", 2).alias("avg_temperature_c"),
    )


def hourly_load_profile(clean: DataFrame) -> DataFrame:
    """Mean consumption per reading by region and hour of day (4 dp)."""
    g = _at_grain(clean, ["region", "hour"])
    return g.select(
        "region", "hour", exact.rounded_mean("cons_units", "cons_n", 4).alias("avg_consumption_kwh")
    )


def ev_hourly_profile(clean: DataFrame) -> DataFrame:
    """Mean EV charging energy per reading by region and hour of day (4 dp)."""
    g = _at_grain(clean, ["region", "hour"])
    return g.select("region", "hour", exact.rounded_mean("ev_units", "ev_n", 4).alias("avg_ev_kwh"))


def solar_hourly_profile(clean: DataFrame) -> DataFrame:
    """Mean solar generation per reading by region and hour of day (4 dp)."""
    g = _at_grain(clean, ["region", "hour"])
    return g.select(
        "region", "hour", exact.rounded_mean("solar_units", "solar_n", 4).alias("avg_solar_kwh")
    )


def weekday_weekend_profile(clean: DataFrame) -> DataFrame:
    """Hourly load profile per region, separately for weekdays and weekends."""
    parts = reading_partials(clean).withColumn("is_weekend", cal.is_weekend("date"))
    g = combine_partials(parts, ["region", "is_weekend", "hour"])
    return g.select(
        "region",
        "is_weekend",
        "hour",
        exact.rounded_mean("cons_units", "cons_n", 4).alias("avg_consumption_kwh"),
    )


def profile_by_region(profile: DataFrame, value: str = "avg_consumption_kwh") -> DataFrame:
    """One row per region, the null one included, with columns h00 to h23."""
    hours = [F.max(F.when(F.col("hour") == h, F.col(value))).alias(f"h{h:02d}") for h in range(24)]
    return profile.groupBy("region").agg(*hours)


def monthly_region_summary(clean: DataFrame) -> DataFrame:
    """Per (month, region): totals, mean, and distinct reporting meters.

    Distinct meters come from a first aggregation to (month, region, meter),
    which also carries the additive partials, instead of a distinct aggregate
    that would duplicate every input row.
    """
    parts = reading_partials(clean).withColumn("month", cal.month_of("date"))
    per_meter = combine_partials(parts, ["month", "region", "meter_id"])
    g = per_meter.groupBy("month", "region").agg(
        *[F.sum(c).alias(c) for c in _SUMS],
        F.count("meter_id").alias("meters"),
    )
    return g.select(
        "month",
        "region",
        exact.rounded_sum("cons_units", 2).alias("total_consumption_kwh"),
        exact.rounded_mean("cons_units", "cons_n", 4).alias("avg_consumption_kwh"),
        "meters",
        exact.rounded_sum("solar_units", 2).alias("total_solar_kwh"),
        exact.rounded_sum("ev_units", 2).alias("total_ev_kwh"),
    )


def meter_daily_load(clean: DataFrame) -> DataFrame:
    """Per (meter, date): exact consumption, solar and EV sums and clean readings."""
    g = _at_grain(clean, ["meter_id", "date"])
    return g.select(
        "meter_id",
        "date",
        exact.units_to_double("cons_units").alias("consumption_kwh"),
        exact.units_to_double("solar_units").alias("solar_kwh"),
        exact.units_to_double("ev_units").alias("ev_kwh"),
        F.col("rows").alias("readings"),
    )


def consumption_rollup(clean: DataFrame) -> DataFrame:
    """Clean consumption per (date, region), per date, and in total (2 dp).

    The rollup runs over the (date, region) aggregate, not the readings, and
    sums exact units, so every level equals summing the readings themselves.
    """
    base = _at_grain(clean, ["date", "region"]).select("date", "region", "cons_units")
    rolled = base.rollup("date", "region").agg(
        F.sum("cons_units").alias("cons_units"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("date_region"))
        .when(F.col("_gid") == 1, F.lit("date"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(
        level.alias("level"),
        "date",
        "region",
        exact.rounded_sum("cons_units", 2).alias("total_consumption_kwh"),
    )


def weather_normalised_daily_load(clean: DataFrame) -> DataFrame:
    """Per (date, region): consumption with the thermal uplift divided out.

    Uses clean rows with both consumption and temperature present.
    """
    rows = clean.filter(F.col("consumption_kwh").isNotNull() & F.col("temperature_c").isNotNull())
    return (
        rows.select(
            cal.date_of("timestamp").alias("date"),
            "region",
            exact.units("consumption_kwh").alias("u"),
            (F.col("consumption_kwh") / weather.thermal_factor("temperature_c")).alias("norm"),
        )
        .groupBy("date", "region")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("u").alias("u"), F.sum("norm").alias("normalised_kwh"))
        .select("date", "region", "rows", exact.units_to_double("u").alias("raw_kwh"), "normalised_kwh")
    )


def solar_yield_ratio(clean: DataFrame) -> DataFrame:
    """Per (meter, month): actual solar output against the expected yield of
    the same daylight hours (06:00-18:00); meters-months with output only."""
    h = cal.hour_of("timestamp")
    rows = clean.filter(h.between(6, 18) & F.col("solar_generation_kwh").isNotNull())
    g = (
        rows.select(
            "meter_id",
            cal.month_of(cal.date_of("timestamp")).alias("month"),
            exact.units("solar_generation_kwh").alias("u"),
            weather.solar_potential("timestamp").alias("expected"),
        )
        .groupBy("meter_id", "month")
        .agg(F.sum("u").alias("u"), F.sum("expected").alias("expected_kwh"))
        .filter(F.col("u") > 0)
    )
    actual = exact.units_to_double("u")
    return g.select(
        "meter_id",
        "month",
        actual.alias("actual_kwh"),
        "expected_kwh",
        F.try_divide(actual, F.col("expected_kwh")).alias("yield_ratio"),
    )


# ------------------------------------------------------------------ grid load


def hourly_grid_load(clean: DataFrame) -> DataFrame:
    """System-wide consumption per (date, hour), rounded half-up to 2 dp."""
    g = _at_grain(clean, ["date", "hour"])
    return g.select("date", "hour", exact.rounded_sum("cons_units", 2).alias("total_grid_load_kwh"))


def _top_hour(loads: DataFrame, part: list[str], load: str) -> DataFrame:
    """Per ``part``, the row with the highest ``load``; earliest hour on ties,
    null load last.  ``row_number() = 1`` plans as a WindowGroupLimit."""
    w = Window.partitionBy(*part).orderBy(F.col(load).desc_nulls_last(), F.col("hour").asc())
    return loads.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def peak_demand_per_day(grid_load: DataFrame) -> DataFrame:
    """Each date's peak hour and its grid load, from :func:`hourly_grid_load`."""
    return _top_hour(grid_load, ["date"], "total_grid_load_kwh").select(
        "date", "hour", "total_grid_load_kwh"
    )


def region_peak_per_day(clean: DataFrame) -> DataFrame:
    """Each region's peak hour and load per day (hourly sums rounded to 2 dp)."""
    g = _at_grain(clean, ["date", "region", "hour"]).select(
        "date", "region", "hour", exact.rounded_sum("cons_units", 2).alias("region_load_kwh")
    )
    return _top_hour(g, ["date", "region"], "region_load_kwh").select(
        "date", "region", "hour", "region_load_kwh"
    )


def top_peak_days(peaks: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` days with the highest grid peak; earlier date wins ties."""
    order = [F.col("total_grid_load_kwh").desc_nulls_last(), F.col("date").asc()]
    top = peaks.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "date",
        "hour",
        "total_grid_load_kwh",
    )


def load_factor(clean: DataFrame) -> DataFrame:
    """Per (date, region): hours with a load, peak hourly load, and load factor
    = mean hourly load / peak, rounded half-up to 4 dp (null for a 0 peak).

    Computed exactly as sum / (hours * peak) in integer units.
    """
    hourly = _at_grain(clean, ["date", "region", "hour"]).select("date", "region", "hour", "cons_units")
    g = hourly.groupBy("date", "region").agg(
        F.count("cons_units").cast("int").alias("hours_present"),
        F.sum("cons_units").alias("s"),
        F.max("cons_units").alias("p"),
    )
    lf = F.expr(
        "CASE WHEN p IS NULL OR p = 0 THEN NULL "
        "ELSE CAST((2 * s * 10000 + hours_present * p) div (2 * hours_present * p) AS DOUBLE) / 10000.0 END"
    )
    return g.select(
        "date", "region", "hours_present", exact.units_to_double("p").alias("peak_load_kwh"), lf.alias("load_factor")
    )


# ----------------------------------------------------------- daily series


def _region_day_cents(clean: DataFrame) -> DataFrame:
    """Per (date, region): clean consumption rounded half-up to cents (bigint)."""
    g = _at_grain(clean, ["date", "region"])
    return g.select("date", "region", exact.rounded_units("cons_units", 2).alias("cents"))


def daily_totals(clean: DataFrame) -> DataFrame:
    """Per date: the sum of the 2-dp rounded regional totals.

    Accepts clean readings (or their partials) or an already built
    :func:`daily_region_summary`, whose rounded totals are then summed.  This
    can differ from rounding the whole day's sum once; both definitions are
    kept (see ``peak_model.daily_rollup``).
    """
    if "total_consumption_kwh" in clean.columns and "cons_units" not in clean.columns:
        per_region = clean.select("date", F.round(F.col("total_consumption_kwh") * 100).cast("long").alias("cents"))
    else:
        per_region = _region_day_cents(clean)
    g = per_region.groupBy("date").agg(F.sum("cents").alias("cents"))
    return g.select("date", exact.cents_to_double("cents").alias("total_consumption_kwh"))


def rolling_daily_mean(totals: DataFrame, n: int = 30, value: str = "total_consumption_kwh") -> DataFrame:
    """Trailing mean of ``value`` over the up to ``n`` rows ending at each date.

    The frame counts rows, not calendar days: a day without clean readings is
    absent, not zero.  The window has no partition key, so its input must be
    one row per date (bounded by the calendar), never raw readings.
    """
    w = Window.orderBy("date").rowsBetween(-(n - 1), 0)
    return totals.select("date", value, F.avg(value).over(w).alias(f"rolling_{n}d"))


def _day_cents(clean: DataFrame) -> DataFrame:
    g = _at_grain(clean, ["date"])
    return g.select("date", exact.rounded_units("cons_units", 2).alias("cents"))


def day_over_day_change(clean: DataFrame) -> DataFrame:
    """System-wide daily clean consumption (2 dp) and the change from the
    previous reported day (exact in cents)."""
    w = Window.orderBy("date")
    d = _day_cents(clean).withColumn("prev", F.lag("cents").over(w))
    return d.select(
        "date",
        exact.cents_to_double("cents").alias("total_kwh"),
        exact.cents_to_double("prev").alias("prev_total_kwh"),
        exact.cents_to_double(F.col("cents") - F.col("prev")).alias("change_kwh"),
    )


def rolling_region_7d(clean: DataFrame, n: int = 7) -> DataFrame:
    """Per region and date: consumption (2 dp) and its trailing ``n``-row mean."""
    w = Window.partitionBy("region").orderBy("date").rowsBetween(-(n - 1), 0)
    d = _region_day_cents(clean).withColumn("total_kwh", exact.cents_to_double("cents"))
    return d.select("region", "date", "total_kwh", F.avg("total_kwh").over(w).alias(f"rolling_{n}d"))


def region_cumulative_consumption(clean: DataFrame) -> DataFrame:
    """Per region and date: consumption (2 dp) and its running total."""
    w = Window.partitionBy("region").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    d = _region_day_cents(clean).withColumn("cum", F.sum("cents").over(w))
    return d.select(
        "region",
        "date",
        exact.cents_to_double("cents").alias("total_kwh"),
        exact.cents_to_double("cum").alias("cumulative_kwh"),
    )


# ------------------------------------------------------------ grid drivers

# Night hours whose mean consumption is a meter's standing (base) load.
BASELOAD_HOURS = (1, 2, 3, 4)


def peak_share_by_region(clean: DataFrame) -> DataFrame:
    """At each day's system peak hour: every region's load (2 dp) and its
    share of the grid load (4 dp, half-up, on the rounded loads).

    One aggregation to (date, hour, region), then one window per date (at
    most 24 hours times the regions): the hour's grid load is the sum over
    rows of the same hour, and the peak hour is the largest struct
    (load present, load in cents, -hour), so ties go to the earliest hour.
    No join, one scan.
    """
    parts = _at_grain(clean, ["date", "hour", "region"]).select("date", "hour", "region", "cons_units")
    same_hour = Window.partitionBy("date").orderBy("hour").rangeBetween(0, 0)
    day = Window.partitionBy("date")
    g = parts.withColumn("grid_units", F.sum("cons_units").over(same_hour))
    g = g.withColumn("grid_cents", exact.rounded_units("grid_units", 2)).withColumn(
        "cents", exact.rounded_units("cons_units", 2)
    )
    peak = F.struct(
        F.col("grid_cents").isNotNull().alias("present"),
        F.col("grid_cents").alias("cents"),
        (-F.col("hour")).alias("neg_hour"),
    )
    g = g.withColumn("_peak", F.max(peak).over(day)).filter(F.col("hour") == -F.col("_peak.neg_hour"))
    share = F.expr(
        "CASE WHEN grid_cents IS NULL OR grid_cents = 0 OR cents IS NULL THEN NULL "
        "ELSE CAST((2 * cents * 10000 + grid_cents) div (2 * grid_cents) AS DOUBLE) / 10000.0 END"
    )
    return g.select(
        "date", "hour", "region", exact.cents_to_double("cents").alias("region_load_kwh"), share.alias("share_of_peak")
    )


def meter_baseload(clean: DataFrame, hours: tuple[int, ...] = BASELOAD_HOURS) -> DataFrame:
    """Per meter and month: mean clean consumption in the night hours
    (01:00-04:59 by default), rounded half-up to 4 dp, a standing-load
    indicator; with the number of night readings behind it."""
    night = clean.filter(cal.hour_of("timestamp").isin(*hours))
    parts = reading_partials(night).withColumn("month", cal.month_of("date"))
    g = combine_partials(parts, ["meter_id", "month"])
    return g.select(
        "meter_id",
        "month",
        exact.rounded_mean("cons_units", "cons_n", 4).alias("baseload_kwh"),
        F.col("cons_n").alias("night_readings"),
    )


def region_profile_pivot(clean: DataFrame) -> DataFrame:
    """The hourly load profile as one row per region, hours across."""
    return profile_by_region(hourly_load_profile(clean))


def solar_export_share(clean: DataFrame) -> DataFrame:
    """Per region and month: solar output, the part of it produced in hours
    where it exceeded the household's consumption, and that part's share."""
    both = clean.where("solar_generation_kwh is not null and consumption_kwh is not null")
    surplus = F.when(F.col("solar_generation_kwh") > F.col("consumption_kwh"), exact.units("solar_generation_kwh"))
    g = both.groupBy("region", cal.month_of("timestamp").alias("month")).agg(
        exact.sum_units("solar_generation_kwh").alias("solar"), F.coalesce(F.sum(surplus), F.lit(0)).alias("surplus")
    )
    return g.select(
        "region",
        "month",
        exact.units_to_double("solar").alias("solar_kwh"),
        exact.units_to_double("surplus").alias("surplus_solar_kwh"),
        F.try_divide(F.col("surplus").cast("double"), F.col("solar").cast("double")).alias("export_share"),
    )
