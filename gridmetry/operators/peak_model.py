"""Daily peak-demand regression.

Clean readings are reduced to one row per day (:func:`daily_features`): the
day's total, largest reading, mean temperature, weekday, month and weekend
flag, labelled with the day's grid peak.  A linear model is fitted with Spark
MLlib on the training days and scored on the rest.

The default features include the *same day's* total consumption, which
contains the label's hour, so the model is a same-day estimate rather than a
forecast; :data:`AHEAD_FEATURES` drops it for a fit usable before the day.

Days are split by a hash of the date (:mod:`gridmetry.functions.split`), so
the split, the fit and every metric are the same under any partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetry.functions import calendar as cal
from gridmetry.functions import exact
from gridmetry.functions.split import day_bucket, split_of
from gridmetry.operators import reports

LABEL = "peak_grid_demand_kwh"
FEATURES = ["temperature_c", "day_of_week", "month", "is_weekend", "total_daily_kwh"]
AHEAD_FEATURES = ["temperature_c", "day_of_week", "month", "is_weekend"]
SEED = 42
FOLDS = 5


class TooFewTrainingDays(ValueError):
    """Raised when the training days cannot determine the regression."""


def daily_rollup(clean: DataFrame, temperature: str = "mean") -> DataFrame:
    """Per date with clean readings: total (2 dp), largest reading, temperature
    and the calendar fields of the date.

    ``temperature="mean"`` is the day's mean reported temperature (unrounded).
    ``temperature="first"`` takes the temperature of the smallest
    (meter_id, timestamp) reading of the day, a deterministic stand-in for an
    arbitrary pick.
    """
    if temperature == "first":
        parts = reports.reading_partials(clean)
        first = (
            clean.select(
                cal.date_of("timestamp").alias("date"),
                F.struct("meter_id", "timestamp", "temperature_c").alias("s"),
            )
            .groupBy("date")
            .agg(F.min("s").alias("s"))
            .select("date", F.col("s.temperature_c").alias("temperature_c"))
        )
        g = reports.combine_partials(parts, ["date"]).join(first, "date")
        temp = F.col("temperature_c")
    elif temperature == "mean":
        g = reports.combine_partials(reports.reading_partials(clean), ["date"])
        temp = exact.exact_mean("temp_units", "temp_n")
    else:
        raise ValueError("temperature must be 'mean' or 'first'")
    return g.select(
        "date",
        exact.rounded_sum("cons_units", 2).alias("total_daily_kwh"),
        F.col("cons_max").alias("peak_reading_kwh"),
        temp.alias("temperature_c"),
        cal.day_of_week("date").alias("day_of_week"),
        cal.month_of("date").alias("month"),
        cal.is_weekend("date").alias("is_weekend"),
    )


def daily_features(clean: DataFrame, temperature: str = "mean") -> DataFrame:
    """Daily rollup with the day's grid peak as the label.

    One path, no join: clean readings are reduced to (date, hour) partials,
    and a single per-day aggregation takes the totals and, as the largest
    struct (load present, load in cents, -hour), the peak hour's load; so
    ties go to the earliest hour and a null load ranks last.
    """
    hourly = reports.combine_partials(reports.reading_partials(clean), ["date", "hour"])
    hourly = hourly.withColumn("_cents", exact.rounded_units("cons_units", 2))
    peak = F.max(F.struct(F.col("_cents").isNotNull(), F.col("_cents"), -F.col("hour"))).alias("_peak")
    sums = [F.sum(c).alias(c) for c in ("cons_units", "temp_units", "temp_n")]
    daily = hourly.groupBy("date").agg(*sums, F.max("cons_max").alias("cons_max"), peak)
    label = exact.cents_to_double(F.col("_peak._cents")).alias(LABEL)
    if temperature == "mean":
        temp = exact.exact_mean("temp_units", "temp_n")
    elif temperature == "first":
        first = daily_rollup(clean, "first").select("date", F.col("temperature_c").alias("_first"))
        daily = daily.join(first, "date")
        temp = F.col("_first")
    else:
        raise ValueError("temperature must be 'mean' or 'first'")
    return daily.select(
        "date",
        exact.rounded_sum("cons_units", 2).alias("total_daily_kwh"),
        F.col("cons_max").alias("peak_reading_kwh"),
        temp.alias("temperature_c"),
        cal.day_of_week("date").alias("day_of_week"),
        cal.month_of("date").alias("month"),
        cal.is_weekend("date").alias("is_weekend"),
        label,
    )


def _complete(daily: DataFrame, features: list[str]) -> Column:
    cond = F.lit(True)
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return cond


def assemble_features(daily: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Per date with every feature present: the features, in order, as an
    array of doubles next to the label."""
    feats = features or FEATURES
    return daily.filter(_complete(daily, feats)).select(
        "date", F.array(*[F.col(c).cast("double") for c in feats]).alias("features"), LABEL
    )


def split_days(daily: DataFrame, train_share: float = 0.8, seed: int = SEED, method: str = "hash") -> DataFrame:
    """Add the date's hash ``bucket`` and its ``split``: 'train' or 'test'.

    ``method="hash"`` (default) decides by the bucket alone, so the split is
    the same under any partitioning.  ``method="random"`` uses
    ``randomSplit`` with ``seed`` over the days in date order in a single
    partition (one row per day, so the partition stays small); it is
    reproducible only for the same set of days.
    """
    with_bucket = daily.withColumn("bucket", day_bucket("date", seed))
    if method == "hash":
        return with_bucket.withColumn("split", split_of("bucket", train_share))
    if method != "random":
        raise ValueError("method must be 'hash' or 'random'")
    ordered = with_bucket.repartition(1).sortWithinPartitions("date")
    train, test = ordered.randomSplit([train_share, 1.0 - train_share], seed)
    return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))


@dataclass
class PeakModel:
    """A fitted linear model: one coefficient per feature, and an intercept."""

    features: list[str]
    coefficients: list[float]
    intercept: float
    train_rows: int
    dropped: list[str] = field(default_factory=list)

    def prediction(self) -> Column:
        """intercept + sum(coefficient * feature), as a column expression."""
        expr = F.lit(float(self.intercept))
        for c, b in zip(self.features, self.coefficients):
            if b != 0.0:
                expr = expr + F.lit(float(b)) * F.col(c).cast("double")
        return expr

    def terms(self) -> list[tuple[str, float]]:
        return list(zip(self.features, self.coefficients)) + [("intercept", self.intercept)]


def fit_peak_model(train: DataFrame, features: list[str] | None = None, label: str = LABEL) -> PeakModel:
    """Least squares with intercept and no regularisation on the training
    days that have every feature (MLlib's normal-equation solver).

    A feature constant over the training days cannot be told apart from the
    intercept; it is left out of the fit and gets coefficient 0.  Too few
    days to determine the remaining coefficients, or days on which some features
    are combinations of others, raise TooFewTrainingDays.
    """
    feats = list(features or FEATURES)
    rows = train.filter(_complete(train, feats) & F.col(label).isNotNull()).select(
        *[F.col(c).cast("double").alias(c) for c in feats], F.col(label).cast("double").alias(label)
    )
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"),
        *[(F.max(c) - F.min(c)).alias(c) for c in feats],
        F.avg(label).alias("_mean"),
    ).first()
    n = int(stats["n"])
    varying = [c for c in feats if stats[c] is not None and stats[c] != 0.0]
    dropped = [c for c in feats if c not in varying]
    if n < len(varying) + 1 or n == 0:
        raise TooFewTrainingDays(
            f"{n} training days cannot determine {len(varying)} coefficients and an intercept"
        )
    if not varying:
        return PeakModel(feats, [0.0] * len(feats), float(stats["_mean"]), n, dropped)
    pairs = [F.corr(a, b) for a in varying for b in varying]
    alike = np.array(rows.agg(*pairs).first(), float).reshape(len(varying), -1)
    if np.linalg.matrix_rank(alike, tol=1e-9, hermitian=True) < len(varying):
        raise TooFewTrainingDays(f"on {n} training days, some of {varying} cannot be told apart")
    assembled = VectorAssembler(inputCols=varying, outputCol="_features").transform(rows)
    lr = LinearRegression(
        featuresCol="_features",
        labelCol=label,
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        solver="normal",
    )
    model = lr.fit(assembled)
    coef = dict(zip(varying, model.coefficients.toArray().tolist()))
    return PeakModel(feats, [float(coef.get(c, 0.0)) for c in feats], float(model.intercept), n, dropped)


def predict_peak(model: PeakModel, days: DataFrame, label: str = LABEL) -> DataFrame:
    """Actual and predicted peak for each day that has every feature."""
    return days.filter(_complete(days, model.features)).select(
        "date", F.col(label), model.prediction().alias("prediction")
    )


def regression_metrics(predictions: DataFrame, label: str = LABEL) -> DataFrame:
    """One row: test rows, RMSE, and R^2 about the held-out mean (null for no
    rows, R^2 also null when the labels do not vary)."""
    err = F.col(label) - F.col("prediction")
    g = predictions.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(err * err).alias("_mse"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"),
    )
    return g.select(
        "test_rows",
        F.sqrt("_mse").alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2"),
    )


def _train_test(daily: DataFrame, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    s = split_days(daily, seed=seed)
    return s.filter(F.col("split") == "train"), s.filter(F.col("split") == "test")


def coefficients_frame(spark_df: DataFrame, model: PeakModel) -> DataFrame:
    """The model's terms as rows (term, coefficient), features then intercept."""
    spark = spark_df.sparkSession
    return spark.createDataFrame(model.terms(), "term string, coefficient double")


def model_report(model: PeakModel, test: DataFrame) -> DataFrame:
    """Name-value rows: split sizes, held-out RMSE and R^2, coefficients, intercept."""
    m = regression_metrics(predict_peak(model, test))
    values = {
        "train_rows": F.lit(float(model.train_rows)),
        "test_rows": F.col("test_rows").cast("double"),
        "rmse": F.col("rmse"),
        "r2": F.col("r2"),
    }
    for c, b in zip(model.features, model.coefficients):
        values[f"coef_{c}"] = F.lit(float(b))
    values["intercept"] = F.lit(float(model.intercept))
    wide = m.select(*[v.cast("double").alias(k) for k, v in values.items()])
    return wide.unpivot([], list(values), "name", "value")


def fit_on_split(daily: DataFrame, features: list[str] | None = None, seed: int = SEED):
    """Fit on the hash-split training days; return (model, train, test)."""
    train, test = _train_test(daily, seed)
    return fit_peak_model(train, features), train, test


def cross_validate(daily: DataFrame, features: list[str] | None = None, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """k-fold cross-validation with folds = hash bucket mod k.

    One row per fold: training and test rows, RMSE and R^2 on the fold.
    """
    feats = list(features or FEATURES)
    with_fold = split_days(daily, seed=seed).withColumn("fold", F.pmod(F.col("bucket"), F.lit(folds)).cast("int"))
    parts = []
    for k in range(folds):
        model = fit_peak_model(with_fold.filter(F.col("fold") != k), feats)
        test = with_fold.filter(F.col("fold") == k)
        m = regression_metrics(predict_peak(model, test))
        parts.append(
            m.select(
                F.lit(k).cast("int").alias("fold"),
                F.lit(model.train_rows).cast("long").alias("train_rows"),
                F.col("test_rows").cast("long").alias("test_rows"),
                "rmse",
                "r2",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def backtest(daily: DataFrame, cutoff: str = "2025-10-01", features: list[str] | None = None) -> DataFrame:
    """Chronological backtest: fit on days before ``cutoff``, score the rest."""
    train = daily.filter(F.col("date") < F.lit(cutoff).cast("date"))
    test = daily.filter(F.col("date") >= F.lit(cutoff).cast("date"))
    model = fit_peak_model(train, features)
    return predict_peak(model, test)
