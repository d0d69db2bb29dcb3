"""The peak regression against exact least squares and its edge cases."""

import datetime as dt
import os

import numpy as np
import pytest

from gridmetry.operators import peak_model as pm
from gridmetry.operators.quality import clean_readings
from gridmetry.sources.tables import readings_table
from tests.conftest import data_root


def _daily(spark, folder="sf0.01"):
    return pm.daily_features(clean_readings(readings_table(spark, os.path.join(data_root(), folder))))


def _lstsq(rows, feats):
    x = np.array([[float(r[c]) for c in feats] for r in rows])
    y = np.array([r[pm.LABEL] for r in rows])
    keep = [i for i in range(x.shape[1]) if np.ptp(x[:, i]) > 0]
    a = np.column_stack([x[:, keep], np.ones(len(x))])
    beta, *_ = np.linalg.lstsq(a, y, rcond=None)
    coefs = [0.0] * len(feats)
    for j, i in enumerate(keep):
        coefs[i] = beta[j]
    return coefs, beta[-1]


def test_fit_matches_exact_least_squares(spark):
    daily = _daily(spark)
    model, train, _ = pm.fit_on_split(daily)
    rows = [r for r in train.collect() if all(r[c] is not None for c in pm.FEATURES)]
    coefs, intercept = _lstsq(rows, pm.FEATURES)
    assert model.train_rows == len(rows)
    assert np.allclose(model.coefficients, coefs, rtol=1e-6, atol=1e-6)
    assert abs(model.intercept - intercept) < 1e-5 * max(1.0, abs(intercept))


def test_metrics_match_numpy(spark):
    daily = _daily(spark)
    model, _, test = pm.fit_on_split(daily)
    preds = pm.predict_peak(model, test).collect()
    y = np.array([r[pm.LABEL] for r in preds])
    p = np.array([r.prediction for r in preds])
    m = pm.regression_metrics(pm.predict_peak(model, test)).first()
    assert m.test_rows == len(preds)
    assert m.rmse == pytest.approx(np.sqrt(np.mean((y - p) ** 2)), rel=1e-9)
    assert m.r2 == pytest.approx(1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2), rel=1e-9)


def test_recovers_an_exact_linear_law(spark):
    rows = []
    for i in range(40):
        d = dt.date(2025, 1, 1) + dt.timedelta(days=i)
        t, dow, mon, wk = (i * 7) % 11 - 3.0, (i % 7) + 1, 1 + i // 31, int(i % 7 in (0, 6))
        total = 100.0 + (i * 13) % 17
        y = 2.0 + 0.5 * t - 1.5 * dow + 3.0 * mon + 4.0 * wk + 0.25 * total
        rows.append((d, total, 1.0, t, dow, mon, wk, y))
    df = spark.createDataFrame(
        rows,
        "date date, total_daily_kwh double, peak_reading_kwh double, temperature_c double, "
        "day_of_week int, month int, is_weekend int, peak_grid_demand_kwh double",
    )
    model = pm.fit_peak_model(df)
    assert np.allclose(model.coefficients, [0.5, -1.5, 3.0, 4.0, 0.25], atol=1e-8)
    assert model.intercept == pytest.approx(2.0, abs=1e-7)


def test_constant_feature_gets_zero(spark):
    daily = _daily(spark).filter("month = 1")
    model = pm.fit_peak_model(daily)
    assert model.coefficients[pm.FEATURES.index("month")] == 0.0
    assert "month" in model.dropped


def test_too_few_days_is_an_error(spark):
    daily = _daily(spark).orderBy("date").limit(3)
    with pytest.raises(pm.TooFewTrainingDays):
        pm.fit_peak_model(daily)


def test_split_ignores_partitioning(spark):
    daily = _daily(spark)
    a = sorted(pm.split_days(daily).select("date", "split").collect())
    b = sorted(pm.split_days(daily.repartition(7)).select("date", "split").collect())
    assert a == b
    train = sum(1 for r in a if r.split == "train")
    assert 0.7 < train / len(a) < 0.9


def test_cross_validation_folds_cover_every_day(spark):
    daily = _daily(spark)
    cv = pm.cross_validate(daily).collect()
    n = pm.assemble_features(daily).count()
    assert sorted(r.fold for r in cv) == [0, 1, 2, 3, 4]
    assert sum(r.test_rows for r in cv) == n
    assert all(r.train_rows + r.test_rows == n for r in cv)
