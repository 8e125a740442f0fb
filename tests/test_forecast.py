"""Feature, model and selection jobs against their reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from sectorflow.operators.models import fit_lasso
from sectorflow.plans import forecast


def test_sector_models_satisfy_kkt(spark, small_dir):
    """Each fitted model is the exact L1 optimum: KKT conditions on its training rows."""
    import numpy as np

    from sectorflow.operators import models as mdl
    from sectorflow.plans import forecast as fc
    split = fc.sector_split(spark, small_dir)
    train = split.where(split.role == mdl.TRAIN).select("target", "x", "target1").toPandas()
    fitted = {r["target"]: r for r in fc.sector_lasso_models(spark, small_dir).collect()}
    assert set(fitted) == set(train["target"])
    for target, g in train.groupby("target"):
        m = fitted[target]
        x = np.vstack(g["x"].to_numpy()).astype(float)
        y = g["target1"].to_numpy(dtype=float)
        z = (x - np.array(m["mean"])) / np.array(m["scale"])
        w = np.array(m["coef"])
        resid = y - m["intercept"] - z @ w
        grad = z.T @ resid / len(y)
        active = w != 0
        assert np.allclose(grad[active], mdl.ALPHA * np.sign(w[active]), atol=1e-9)
        assert np.all(np.abs(grad[~active]) <= mdl.ALPHA + 1e-9)


def test_sector_models_reach_mllib_objective(spark, small_dir):
    """An independent solver on the same standardised rows reaches the same L1 objective."""
    import numpy as np
    from pyspark.ml.linalg import Vectors
    from pyspark.ml.regression import LinearRegression

    from sectorflow.operators import models as mdl
    from sectorflow.plans import forecast as fc
    split = fc.sector_split(spark, small_dir)
    train = split.where(split.role == mdl.TRAIN).select("target", "x", "target1").toPandas()
    fitted = {r["target"]: r for r in fc.sector_lasso_models(spark, small_dir).collect()}

    def objective(z, y, w, b):
        r = y - b - z @ w
        return r @ r / (2 * len(y)) + mdl.ALPHA * np.abs(w).sum()

    for target in sorted(fitted)[:4]:
        g = train[train["target"] == target]
        m = fitted[target]
        z = (np.vstack(g["x"].to_numpy()) - np.array(m["mean"])) / np.array(m["scale"])
        y = g["target1"].to_numpy(dtype=float)
        df = spark.createDataFrame([(Vectors.dense(row), float(v)) for row, v in zip(z, y)],
                                   ["features", "label"])
        lr = LinearRegression(regParam=mdl.ALPHA, elasticNetParam=1.0, standardization=False,
                              fitIntercept=True, tol=1e-12, maxIter=1000).fit(df)
        ours = objective(z, y, np.array(m["coef"]), m["intercept"])
        theirs = objective(z, y, lr.coefficients.toArray(), lr.intercept)
        assert ours <= theirs + 1e-12
        assert abs(ours - theirs) <= 1e-7 * max(1.0, theirs)


def test_constant_feature_has_scale_one_and_no_weight(spark):
    rows = [("t", ["a", "flat"], [float(i % 7), 0.1], float(i % 7) / 10) for i in range(300)]
    train = spark.createDataFrame(rows, "target string, names array<string>, x array<double>, y double")
    model = fit_lasso(train, alpha=1e-4).first()
    assert model.scale[1] == 1 and model.coef[1] == 0 and model.coef[0] > 0


def test_next_bar_is_the_first_one_after_the_pick(spark):
    day = dt.date(2024, 1, 1)
    bars = spark.createDataFrame(
        [(day + dt.timedelta(days=i), "A", 100.0, 101.0, 99.0, 100.0 + i) for i in (0, 1, 4)],
        "date date, symbol string, open double, high double, low double, close double")
    picks = spark.createDataFrame(
        [(day + dt.timedelta(days=i), "A", forecast.BUY) for i in (0, 1, 2, 4)], "date date, symbol string, side int")
    got = {r.date.day: (r.next_date and r.next_date.day, r.realized) for r in forecast.next_bar_returns(picks, bars, 0.5).collect()}
    assert got == {1: (2, 0.01), 2: (5, 0.04), 3: (5, 0.04), 5: (None, None)}
