"""Forecasts without collinear features."""

from __future__ import annotations

import datetime as dt

import numpy as np

from sectorflow.plans import collinearity

ROWS = "target string, date date, names array<string>, x array<double>, target1 double"
NAMES = ["a", "b", "c", "d", "e", "f"]


def made_rows(n=80):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(n, 6)) * [1, 0.01, 1, 1, 1, 1]
    x[:, 2] = x[:, 0] - 50 * x[:, 1]  # c is explained in full by a and b
    x[:, 3] = 0.3  # constant
    x[:, 5] = x[:, 4] + 0.1 * rng.normal(size=n)
    y = 0.01 * x[:, 0] - 0.02 * x[:, 4] + 0.001 * rng.normal(size=n)
    return x, y


def plain_inflation(x, j):
    others = np.column_stack([np.ones(len(x)), np.delete(x, j, axis=1)])
    rest = x[:, j] - others @ np.linalg.lstsq(others, x[:, j], rcond=None)[0]
    return ((x[:, j] - x[:, j].mean()) ** 2).sum() / (rest ** 2).sum()


def test_explained_features_go_one_at_a_time():
    x, _ = made_rows()
    found = {name: (vif, order) for name, vif, order in collinearity.drop_explained(NAMES, x)}
    assert found["d"] == (None, 1) and found["c"] == (np.inf, 2) and found["f"][1] in (3, None)
    dropped = "f" if found["f"][1] else "e"
    assert found[dropped][1] == 3 and np.isclose(found[dropped][0], plain_inflation(x[:, [0, 1, 4, 5]], 3 if dropped == "f" else 2))
    kept = [NAMES.index(n) for n in found if found[n][1] is None]
    assert len(kept) == 3 and all(np.isclose(found[NAMES[k]][0], plain_inflation(x[:, kept], i)) for i, k in enumerate(kept))


def test_fewer_rows_than_features():
    x, _ = made_rows(4)
    kept = [name for name, _, order in collinearity.drop_explained(NAMES, x) if order is None]
    assert 0 < len(kept) < 4


def test_lean_forecast_on_whole_tables(spark, small_dir, scratch_dir):
    got = collinearity.vif_forecast(spark, small_dir, scratch_dir).collect()
    assert len(got) == 17 and all(r.kept == sorted(r.kept) and r.pred is not None for r in got)
    inflation = spark.read.parquet(f"{scratch_dir}/inflation")
    assert inflation.where("dropped is null and vif > 10").isEmpty() and not inflation.where("dropped is not null").isEmpty()
    assert spark.read.parquet(f"{scratch_dir}/sectors").count() == 17 and spark.read.parquet(f"{scratch_dir}/picks").columns[0] == "date"
