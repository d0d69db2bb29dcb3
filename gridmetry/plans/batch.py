"""The batch runs over landed readings.

Every run reduces the clean landed readings once to (date, hour, region)
partials (:func:`gridmetry.operators.reports.hourly_partials`): at most 24
rows per region per day, however many meters report.  The partials are cut
from their lineage in the shared checkpoint folder, and every report, the
daily model table and the trend are derived from them, so raw readings are
scanned once per run instead of once per output.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmetry.operators import peak_model as pm
from gridmetry.operators import reports
from gridmetry.operators.quality import clean_readings, fault_summary, quarantine_readings
from gridmetry.plans.ingest import readings_ingest
from gridmetry.schema import MEASURED_SCHEMA
from gridmetry.session import cut_lineage
from gridmetry.sources import csv_text
from gridmetry.sources.csv_readings import read_readings
from gridmetry.sources.sinks import export_report, land_readings, read_landed, read_report, write_table

log = logging.getLogger(__name__)

PEAKS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("total_grid_load_kwh", T.DoubleType()),
    ]
)


def landed_partials(spark: SparkSession, landed_path: str) -> DataFrame:
    """Clean landed readings reduced to checkpointed (date, hour, region) partials."""
    clean = clean_readings(read_landed(spark, landed_path))
    return cut_lineage(reports.hourly_partials(clean))


@dataclass
class ReportPaths:
    daily_region_summary: str
    hourly_load_profile: str
    peak_demand_per_day: str


def write_reports(partials: DataFrame, out_dir: str) -> ReportPaths:
    """Export the three load reports as headered CSV ordered by their grain."""
    paths = ReportPaths(
        os.path.join(out_dir, "daily_region_summary"),
        os.path.join(out_dir, "hourly_load_profile"),
        os.path.join(out_dir, "peak_demand_per_day"),
    )
    export_report(reports.daily_region_summary(partials), paths.daily_region_summary, ["date", "region"])
    export_report(reports.hourly_load_profile(partials), paths.hourly_load_profile, ["region", "hour"])
    peaks = reports.peak_demand_per_day(reports.hourly_grid_load(partials))
    export_report(peaks, paths.peak_demand_per_day, ["date"])
    return paths


def daily_reporting_run(spark: SparkSession, landed_path: str, out_dir: str) -> DataFrame:
    """Build and export the three load reports; return the daily grid peaks."""
    paths = write_reports(landed_partials(spark, landed_path), out_dir)
    return read_report(spark, paths.peak_demand_per_day, PEAKS_SCHEMA)


@dataclass
class ModelOutputs:
    model: pm.PeakModel
    predictions_path: str
    metrics_path: str


def run_peak_model(partials: DataFrame, out_dir: str) -> ModelOutputs:
    """Daily features, hash split, fit on training days, score held-out days;
    write predictions (CSV by date) and the metrics table."""
    daily = cut_lineage(pm.daily_features(partials))
    model, _, test = pm.fit_on_split(daily)
    predictions_path = os.path.join(out_dir, "peak_demand_predictions")
    metrics_path = os.path.join(out_dir, "model_metrics")
    export_report(pm.predict_peak(model, test), predictions_path, ["date"])
    write_table(pm.model_report(model, test), metrics_path)
    return ModelOutputs(model, predictions_path, metrics_path)


def peak_model_run(spark: SparkSession, landed_path: str, out_dir: str) -> DataFrame:
    """Fit and evaluate the peak model from landed readings; return its report."""
    out = run_peak_model(landed_partials(spark, landed_path), out_dir)
    return spark.read.parquet(out.metrics_path)


def trend(partials: DataFrame, n: int = 30) -> DataFrame:
    """Daily totals (sum of rounded regional totals) with their rolling mean."""
    return reports.rolling_daily_mean(reports.daily_totals(partials), n)


def consumption_trend_run(spark: SparkSession, landed_path: str, out_dir: str) -> DataFrame:
    """Export the daily consumption trend with its 30-row rolling mean."""
    path = os.path.join(out_dir, "daily_consumption_trend")
    export_report(trend(landed_partials(spark, landed_path)), path, ["date"])
    schema = T.StructType(
        [
            T.StructField("date", T.DateType()),
            T.StructField("total_consumption_kwh", T.DoubleType()),
            T.StructField("rolling_30d", T.DoubleType()),
        ]
    )
    return read_report(spark, path, schema)


def write_outputs(spark: SparkSession, partials: DataFrame, quarantine_path: str, out_dir: str) -> DataFrame:
    """Write the reports, the model's outputs and the trend.

    Returns one row per output, the quarantine table included: its name, its
    rows and the total of its main measure, all taken from what was written.
    """
    paths = write_reports(partials, out_dir)
    model = run_peak_model(partials, out_dir)
    trend_path = os.path.join(out_dir, "daily_consumption_trend")
    write_table(trend(partials), trend_path)

    def written(name: str, rows: DataFrame, measure: str) -> DataFrame:
        total = F.sum(F.col(measure).cast("double")).alias("control_total")
        return rows.agg(F.count(F.lit(1)).alias("rows"), total).select(F.lit(name).alias("output"), "rows", "control_total")

    csv = spark.read.options(**csv_text.READ).csv
    outputs = [
        written("quarantine", spark.read.parquet(quarantine_path), "consumption_kwh"),
        written("daily_region_summary", csv(paths.daily_region_summary), "total_consumption_kwh"),
        written("hourly_load_profile", csv(paths.hourly_load_profile), "avg_consumption_kwh"),
        written("peak_demand_per_day", csv(paths.peak_demand_per_day), "total_grid_load_kwh"),
        written("peak_demand_predictions", csv(model.predictions_path), "prediction"),
        written("model_metrics", spark.read.parquet(model.metrics_path), "value"),
        written("daily_consumption_trend", spark.read.parquet(trend_path), "total_consumption_kwh"),
    ]
    return reduce(DataFrame.unionByName, outputs)


def full_batch_run(spark: SparkSession, source: str | list[str], out_dir: str, format: str = "parquet") -> DataFrame:
    """Ingest, audit, report, model and trend in one run over readings with
    arrival times; each output's name and row count."""
    ingest = readings_ingest(spark, source, os.path.join(out_dir, "ingest"), format)
    partials = landed_partials(spark, ingest.landed_path)
    return write_outputs(spark, partials, ingest.quarantine_path, out_dir).drop("control_total")


def csv_batch_run(spark: SparkSession, source: str | list[str], out_dir: str) -> DataFrame:
    """The whole batch from nine-column CSV files; each output's name, row
    count and control total.

    Without arrival times readings have no versions, so every row counts,
    repeats included.  The text is parsed once, into a landed Parquet table.
    """
    landed_path = os.path.join(out_dir, "landed")
    land_readings(read_readings(spark, source), landed_path)
    schema = T.StructType(MEASURED_SCHEMA.fields + [T.StructField("date", T.DateType())])
    readings = spark.read.schema(schema).parquet(landed_path).drop("date")
    audit = fault_summary(readings).first()
    log.info("csv batch: total=%d faulty=%d", audit["total_rows"], audit["faulty_rows"])
    quarantine_path = os.path.join(out_dir, "quarantine")
    write_table(quarantine_readings(readings), quarantine_path)
    partials = cut_lineage(reports.hourly_partials(clean_readings(readings)))
    return write_outputs(spark, partials, quarantine_path, out_dir)
