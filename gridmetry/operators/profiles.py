"""Meter load-profile clustering.

Each meter's clean readings are reduced to its average consumption per hour
of day, scaled by the meter's own mean so that the *shape* (when the meter
draws), not the size, drives the grouping.  MLlib k-means then groups meters
with similar shapes, e.g. evening-peaked commuter homes versus flat daytime
loads.  The input to k-means is one row per meter, and k-means runs
distributed over those rows.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetry.functions import calendar as cal
from gridmetry.functions import exact
from gridmetry.operators.quality import clean_readings

HOURS = list(range(24))


def meter_hour_shape(readings: DataFrame) -> DataFrame:
    """Per meter: 24 columns h0..h23 of mean clean consumption per hour,
    divided by the meter's mean over its hours; readings counted.

    Readings are aggregated once to (meter, hour); each meter then gathers
    its at most 24 hourly means into a map, so one scan and no pivot or
    second pass is needed.  An hour a meter never reported takes the value 1
    (the meter's mean), so it pulls the shape toward flat instead of toward
    zero.
    """
    clean = clean_readings(readings).filter(F.col("consumption_kwh").isNotNull())
    per_hour = clean.groupBy("meter_id", cal.hour_of("timestamp").alias("hour")).agg(
        exact.sum_units("consumption_kwh").alias("units"), F.count(F.lit(1)).alias("n")
    )
    per_hour = per_hour.withColumn("mean_kwh", exact.exact_mean("units", "n"))
    per_meter = per_hour.groupBy("meter_id").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("hour", "mean_kwh")))).alias("by_hour"),
        F.sum("n").alias("readings"),
    )
    present = F.map_values("by_hour")
    mean = F.aggregate(present, F.lit(0.0), lambda a, x: a + x) / F.size(present)
    return per_meter.withColumn("_mean", mean).select(
        "meter_id",
        *[
            F.coalesce(F.try_divide(F.element_at("by_hour", F.lit(h)), F.col("_mean")), F.lit(1.0)).alias(f"h{h}")
            for h in HOURS
        ],
        "readings",
    )


def meter_profile_clusters(
    readings: DataFrame, k: int = 4, seed: int = 42, max_iterations: int = 50, partitions: int = 16
) -> DataFrame:
    """Per meter: its cluster, reading count, peak hour and 24-hour shape.

    K-means picks its first centres by partition and row order.  Meters are
    therefore dealt by their id into a fixed number of ``partitions`` and
    sorted, so the groups do not depend on how the readings are stored.
    """
    shaped = meter_hour_shape(readings).repartition(partitions, "meter_id").sortWithinPartitions("meter_id")
    hcols = [f"h{h}" for h in HOURS]
    vec = VectorAssembler(inputCols=hcols, outputCol="_shape").transform(shaped)
    model = KMeans(k=k, seed=seed, featuresCol="_shape", predictionCol="cluster", maxIter=max_iterations).fit(vec)
    scored = model.transform(vec)
    shape = F.array(*[F.col(c) for c in hcols])
    peak_hour = F.array_position(shape, F.array_max(shape)) - 1
    return scored.select(
        "meter_id",
        F.col("cluster").cast("int").alias("cluster"),
        "readings",
        peak_hour.cast("int").alias("peak_hour"),
        shape.alias("shape"),
    )
