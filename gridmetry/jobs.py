"""Named jobs over a folder of input tables.

Each job takes a Spark session and the folder that holds ``readings``,
``meters``, ``grid_regions`` and ``weather`` as Parquet, and returns a DataFrame.  Jobs
that write (landing, exports, batch runs) put their output in a new folder
under the session's shared checkpoint folder and return what they wrote, read
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmetry.operators import billing, charging, enrich, households as homes, outages, peak_model as pm
from gridmetry.operators import profiles, quality, registry, reports, sketches, versions
from gridmetry.plans import batch, forecasts, households
from gridmetry.plans.ingest import readings_ingest as _ingest
from gridmetry.session import cut_lineage, work_dir
from gridmetry.sources import sinks
from gridmetry.sources.tables import grid_regions_table, meters_table, readings_table, table_path, weather_table

# ------------------------------------------------------------------ helpers


def _readings(spark: SparkSession, table_dir: str) -> DataFrame:
    return readings_table(spark, table_dir)


def _clean(spark: SparkSession, table_dir: str) -> DataFrame:
    return quality.clean_readings(_readings(spark, table_dir))


def _daily(spark: SparkSession, table_dir: str) -> DataFrame:
    """Daily model table, cut from its lineage: the fit reads it several times."""
    return cut_lineage(pm.daily_features(_clean(spark, table_dir)))


def _landed(spark: SparkSession, table_dir: str) -> str:
    out = work_dir(spark, "ingest")
    return _ingest(spark, table_path(table_dir, "readings"), out).landed_path


def _resolved_partials(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clean latest readings reduced to (date, hour, region), cut from their lineage."""
    latest = quality.valid_readings(versions.dedupe_readings(_readings(spark, table_dir)))
    return cut_lineage(reports.hourly_partials(quality.clean_readings(latest)))


# -------------------------------------------------------------- enrichment


def with_calendar(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every reading with hour, weekday (Sunday = 1), month, date and weekend flag."""
    return enrich.with_calendar(_readings(spark, table_dir))


def with_load_shape(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every reading with the typical household load weight of its hour and the weekend factor."""
    return enrich.with_load_shape(_readings(spark, table_dir))


def with_seasonal_temperature(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every reading with the seasonal normal temperature of its date."""
    return enrich.with_seasonal_temperature(_readings(spark, table_dir))


def with_thermal_factor(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every reading with the heating/cooling uplift implied by its temperature."""
    return enrich.with_thermal_factor(_readings(spark, table_dir))


def with_solar_potential(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every reading with the expected rooftop solar yield of its hour and season."""
    return enrich.with_solar_potential(_readings(spark, table_dir))


def with_ev_window(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every reading flagged 1 inside the 18:00-01:59 EV charging window."""
    return enrich.with_ev_window(_readings(spark, table_dir))


# ----------------------------------------------------------------- quality


def clean_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Readings flagged good (fault_flag 0), the input of every report."""
    return _clean(spark, table_dir)


def quarantine_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Faulty readings, stored as a table of their own and read back."""
    path = work_dir(spark, "quarantine")
    sinks.write_table(quality.quarantine_readings(_readings(spark, table_dir)), path)
    return spark.read.parquet(path)


def invalid_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Readings with a null measured field or an unknown flag, with the reason."""
    return quality.invalid_readings(_readings(spark, table_dir))


def row_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Number of loaded readings."""
    return quality.row_count(_readings(spark, table_dir))


def fault_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quarantined readings and their share of all readings."""
    return quality.fault_summary(_readings(spark, table_dir))


def meter_fault_rate(spark: SparkSession, table_dir: str) -> DataFrame:
    """Share of faulty readings per meter, for maintenance planning."""
    return quality.meter_fault_rate(_readings(spark, table_dir))


def top_faulty_meters(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten meters with the most faulty readings."""
    return quality.top_faulty_meters(_readings(spark, table_dir))


def voltage_excursions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Meter-days with readings outside the 225-235 V band."""
    return quality.voltage_excursions(_readings(spark, table_dir))


def late_arrival_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per reading date, how many readings arrived more than 48 h late and the worst delay."""
    return quality.late_arrival_report(_readings(spark, table_dir))


def missing_hours(spark: SparkSession, table_dir: str) -> DataFrame:
    """Meter-days that reported, but not all 24 hours."""
    return quality.missing_hours(_readings(spark, table_dir))


def meter_reading_gaps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Runs of consecutive missing hours between a meter's readings."""
    return quality.meter_reading_gaps(_readings(spark, table_dir))


def dedupe_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Readings reduced to the latest version of each meter-hour."""
    return versions.dedupe_readings(_readings(spark, table_dir))


# ----------------------------------------------------------------- reports


def daily_region_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Daily consumption, solar, EV and temperature summary per region."""
    return reports.daily_region_summary(_clean(spark, table_dir))


def hourly_load_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean consumption per reading by region and hour of day."""
    return reports.hourly_load_profile(_clean(spark, table_dir))


def ev_hourly_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean EV charging energy per reading by region and hour of day."""
    return reports.ev_hourly_profile(_clean(spark, table_dir))


def solar_hourly_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean solar generation per reading by region and hour of day."""
    return reports.solar_hourly_profile(_clean(spark, table_dir))


def weekday_weekend_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hourly load profile per region, separately for weekdays and weekends."""
    return reports.weekday_weekend_profile(_clean(spark, table_dir))


def hourly_grid_load(spark: SparkSession, table_dir: str) -> DataFrame:
    """System-wide household load per date and hour."""
    return reports.hourly_grid_load(_clean(spark, table_dir))


def peak_demand_per_day(spark: SparkSession, table_dir: str) -> DataFrame:
    """The hour in which the grid load peaked each day, and that load."""
    return reports.peak_demand_per_day(reports.hourly_grid_load(_clean(spark, table_dir)))


def region_peak_per_day(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each region's peak hour and load per day."""
    return reports.region_peak_per_day(_clean(spark, table_dir))


def top_peak_days(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten days with the highest grid peak."""
    return reports.top_peak_days(peak_demand_per_day(spark, table_dir))


def daily_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """System-wide daily consumption built from the rounded regional daily totals."""
    return reports.daily_totals(_clean(spark, table_dir))


def rolling_daily_mean(spark: SparkSession, table_dir: str) -> DataFrame:
    """Daily totals with their trailing 30-row mean (the consumption trend)."""
    return reports.rolling_daily_mean(reports.daily_totals(_clean(spark, table_dir)), 30)


def meter_daily_load(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per meter and day: clean consumption, solar and EV energy and clean readings."""
    return reports.meter_daily_load(_clean(spark, table_dir))


def monthly_region_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Monthly totals and reporting meters per region."""
    return reports.monthly_region_summary(_clean(spark, table_dir))


def consumption_rollup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clean consumption per date and region, per date, and in total."""
    return reports.consumption_rollup(_clean(spark, table_dir))


def load_factor(spark: SparkSession, table_dir: str) -> DataFrame:
    """Daily load factor per region: mean hourly load over peak hourly load."""
    return reports.load_factor(_clean(spark, table_dir))


def rolling_region_7d(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per region, daily consumption with its trailing 7-row mean."""
    return reports.rolling_region_7d(_clean(spark, table_dir))


def day_over_day_change(spark: SparkSession, table_dir: str) -> DataFrame:
    """System-wide daily consumption and its change from the previous reported day."""
    return reports.day_over_day_change(_clean(spark, table_dir))


def region_cumulative_consumption(spark: SparkSession, table_dir: str) -> DataFrame:
    """Running year-to-date consumption per region."""
    return reports.region_cumulative_consumption(_clean(spark, table_dir))


def weather_normalised_daily_load(spark: SparkSession, table_dir: str) -> DataFrame:
    """Daily regional consumption with the thermal uplift divided out."""
    return reports.weather_normalised_daily_load(_clean(spark, table_dir))


def solar_yield_ratio(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per meter and month, actual solar output against the expected yield."""
    return reports.solar_yield_ratio(_clean(spark, table_dir))


def peak_share_by_region(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each region's load and share at the daily system peak hour."""
    return reports.peak_share_by_region(_clean(spark, table_dir))


def meter_baseload(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per meter and month, the night-time standing load."""
    return reports.meter_baseload(_clean(spark, table_dir))


def region_profile_pivot(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hourly load profile as one row per region with a column per hour."""
    return reports.region_profile_pivot(_clean(spark, table_dir))


def solar_export_share(spark: SparkSession, table_dir: str) -> DataFrame:
    """Share of rooftop solar output produced in hours of surplus, per region and month."""
    return reports.solar_export_share(_clean(spark, table_dir))


def approx_consumption_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate median, p95 and p99 of clean consumption per region."""
    return sketches.approx_consumption_quantiles(_readings(spark, table_dir))


def approx_distinct_meters(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate number of distinct meters reporting each day."""
    return sketches.approx_distinct_meters(_readings(spark, table_dir))


# ---------------------------------------------------------------- registry


def latest_meter_record(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current registry record of each meter, with its canonical region."""
    return registry.latest_meter_record(meters_table(spark, table_dir), grid_regions_table(spark, table_dir))


def orphan_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Meters that send readings but are missing from the registry."""
    return registry.orphan_readings(_readings(spark, table_dir), meters_table(spark, table_dir))


def meters_without_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Registered meters that never sent a reading."""
    return registry.meters_without_readings(_readings(spark, table_dir), meters_table(spark, table_dir))


def readings_with_meter(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each reading with the registry attributes in force at its hour."""
    return registry.readings_with_meter(_readings(spark, table_dir), meters_table(spark, table_dir))


def contract_overload_hours(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hours in which a meter drew more than its contracted capacity."""
    return registry.contract_overload_hours(_readings(spark, table_dir), meters_table(spark, table_dir))


def meter_day_completeness(spark: SparkSession, table_dir: str) -> DataFrame:
    """Share of each region's registered meters that delivered all 24 hours, per date."""
    return registry.meter_day_completeness(
        _readings(spark, table_dir), meters_table(spark, table_dir), grid_regions_table(spark, table_dir)
    )


def operator_daily_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Daily clean consumption, meters and regions per network operator."""
    return registry.operator_daily_summary(_readings(spark, table_dir), grid_regions_table(spark, table_dir))


def meter_profile_clusters(spark: SparkSession, table_dir: str) -> DataFrame:
    """Meters grouped by the shape of their average 24-hour load profile."""
    return profiles.meter_profile_clusters(_readings(spark, table_dir))


# ------------------------------------------------------------------- model


def daily_rollup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-day totals, largest reading, mean temperature and calendar fields."""
    return pm.daily_rollup(_clean(spark, table_dir))


def daily_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """The daily model table: rollup plus the day's grid peak as the label."""
    return pm.daily_features(_clean(spark, table_dir))


def assemble_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each complete day's five model features as an array next to the label."""
    return pm.assemble_features(pm.daily_features(_clean(spark, table_dir)))


def split_days(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each model day's hash bucket and its train/test split."""
    return pm.split_days(pm.daily_features(_clean(spark, table_dir))).select("date", "bucket", "split")


def fit_peak_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """Coefficients of the daily peak regression fitted on training days."""
    daily = _daily(spark, table_dir)
    model, _, _ = pm.fit_on_split(daily)
    return pm.coefficients_frame(daily, model)


def predict_peak(spark: SparkSession, table_dir: str) -> DataFrame:
    """Actual and predicted peak of each held-out day."""
    model, _, test = pm.fit_on_split(_daily(spark, table_dir))
    return pm.predict_peak(model, test)


def regression_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Held-out RMSE and R-squared of the peak model."""
    return pm.regression_metrics(predict_peak(spark, table_dir))


def model_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Split sizes, held-out metrics, coefficients and intercept as name-value rows."""
    model, _, test = pm.fit_on_split(_daily(spark, table_dir))
    return pm.model_report(model, test)


def peak_model_cross_validation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Five-fold cross-validation of the peak regression."""
    return pm.cross_validate(_daily(spark, table_dir))


def peak_model_backtest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Peak predictions for days from October on, fitted on earlier days."""
    return pm.backtest(_daily(spark, table_dir))


def peak_forecast_ahead(spark: SparkSession, table_dir: str) -> DataFrame:
    """Peak regression without the same-day total, usable before the day."""
    daily = _daily(spark, table_dir)
    model, _, _ = pm.fit_on_split(daily, pm.AHEAD_FEATURES)
    return pm.coefficients_frame(daily, model)


# ------------------------------------------------------------ sinks, runs


def land_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Land every readings row partitioned by date and read the folder back."""
    path = work_dir(spark, "landed")
    sinks.land_readings(_readings(spark, table_dir), path)
    return sinks.read_landed(spark, path)


def export_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Export the hourly load profile as headered CSV and read it back."""
    path = work_dir(spark, "hourly_load_profile")
    profile = reports.hourly_load_profile(_clean(spark, table_dir))
    sinks.export_report(profile, path, ["region", "hour"])
    return sinks.read_report(spark, path, profile.schema)


def readings_ingest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Resolve, validate and land the readings; the landed table read back."""
    return sinks.read_landed(spark, _landed(spark, table_dir))


def daily_reporting_run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Build and export the three load reports from landed readings; the daily peaks."""
    landed = _landed(spark, table_dir)
    return batch.daily_reporting_run(spark, landed, work_dir(spark, "reports"))


def peak_model_run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fit and evaluate the peak model from landed readings; its report."""
    landed = _landed(spark, table_dir)
    return batch.peak_model_run(spark, landed, work_dir(spark, "model"))


def consumption_trend_run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Export the daily consumption trend from landed readings; the trend."""
    landed = _landed(spark, table_dir)
    return batch.consumption_trend_run(spark, landed, work_dir(spark, "trend"))


def full_batch_run(spark: SparkSession, table_dir: str) -> DataFrame:
    """The whole batch run; each output's name and row count."""
    return batch.full_batch_run(spark, table_path(table_dir, "readings"), work_dir(spark, "batch"))


# ------------------------------------------------- forecasts, bills, history


def day_ahead_peak_run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Forecast the grid's daily peak a day ahead and export it."""
    partials = _resolved_partials(spark, table_dir)
    return forecasts.day_ahead_peak_run(partials, weather_table(spark, table_dir), work_dir(spark, "peak-forecast"))


def peak_range_forecast_run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Forecast the grid's daily peak with the range that holds it nine times in ten."""
    partials = _resolved_partials(spark, table_dir)
    return forecasts.peak_range_forecast_run(partials, weather_table(spark, table_dir), work_dir(spark, "peak-ranges"))


def regional_load_forecast_run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Forecast each region's mean hourly household load a day ahead."""
    partials = _resolved_partials(spark, table_dir)
    return forecasts.regional_load_forecast_run(partials, weather_table(spark, table_dir), work_dir(spark, "load-forecast"))


def monthly_billing_run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Energy taken from and fed into the grid per meter and month."""
    return forecasts.monthly_billing_run(_readings(spark, table_dir), work_dir(spark, "billing"))


def registry_history_load(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each version of each meter record with its period of validity."""
    meters, regions = meters_table(spark, table_dir), grid_regions_table(spark, table_dir)
    return forecasts.registry_history_load(meters, regions, work_dir(spark, "registry-history"))


def report_restatement(spark: SparkSession, table_dir: str) -> DataFrame:
    """How each day's regional consumption changed since its first report."""
    return billing.report_restatement(_readings(spark, table_dir))


def fault_detection(spark: SparkSession, table_dir: str) -> DataFrame:
    """Dropouts and spikes found from the readings themselves."""
    return quality.detect_faults(_readings(spark, table_dir))


# ------------------------------------------------------ households, outages


def outage_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """Runs of hours in which many meters of a region were out at once."""
    return outages.outage_events(_readings(spark, table_dir))


def meter_weather_response(spark: SparkSession, table_dir: str) -> DataFrame:
    """How strongly each household's consumption rises in cold weather."""
    return homes.meter_weather_response(_readings(spark, table_dir))


def managed_charging_potential(spark: SparkSession, table_dir: str) -> DataFrame:
    """How far each region's evening peak would fall with EV charging spread over the night."""
    return charging.managed_charging_potential(_readings(spark, table_dir))


def registry_mismatches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Registry records of solar and EV chargers that readings contradict."""
    return registry.registry_mismatches(_readings(spark, table_dir), meters_table(spark, table_dir))


def approx_active_meters(spark: SparkSession, table_dir: str) -> DataFrame:
    """Meters that reported in the last 7, 30 and 365 days, from stored daily sketches."""
    path = work_dir(spark, "meter-sketches")
    sinks.write_table(sketches.daily_meter_sketches(_readings(spark, table_dir)), path)
    return sketches.active_meters(spark.read.parquet(path))


def interval_estimation_run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every meter's complete hourly consumption, estimates marked as such."""
    return households.interval_estimation_run(_readings(spark, table_dir), work_dir(spark, "complete-series"))


def usage_comparison_run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each household's monthly consumption beside that of similar ones."""
    regions = grid_regions_table(spark, table_dir)
    return households.usage_comparison_run(_readings(spark, table_dir), regions, work_dir(spark, "comparison"))


def meter_data_request_run(spark: SparkSession, table_dir: str, meter_id: str = "ARD-0000000") -> DataFrame:
    """Everything stored about one meter, exported for its household."""
    history = work_dir(spark, "meter-history")
    households.land_meter_history(_readings(spark, table_dir), history)
    return households.meter_data_request_run(spark, history, meters_table(spark, table_dir), meter_id, work_dir(spark, "data-request"))
