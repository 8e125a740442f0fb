"""Sector forecast without collinear features.

Many sector features say nearly the same, which makes the weights of a model hard to read and quick to
change.  Here each target first drops the features that its others explain, one at a time, by their
variance inflation; the usual sparse model is then fitted on what is left.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.operators import models
from sectorflow.plans import features, forecast, market
from sectorflow.session import work_dir
from sectorflow.sources.appended import overwrite_snapshot

MAX_VIF = 10.0
#: Features this close to the greatest inflation, as a share of it, count as tied.
TIE = 0.001
#: From this inflation on, a feature counts as fully explained by the others.
FULLY_EXPLAINED = 1e10

LEAN_SCHEMA = ("target string, date date, pred double, n_train bigint, "
               "features array<struct<feature:string,vif:double,dropped:int>>")


def inflation(r: np.ndarray) -> np.ndarray:
    """Variance inflation of features from ``r``, whose columns have unit length and their correlations as products."""
    _, s, vt = np.linalg.svd(r, full_matrices=True)
    s = np.maximum(np.pad(s, (0, r.shape[1] - len(s))), 1e-16)
    vif = ((vt / s[:, None]) ** 2).sum(axis=0)
    return np.where(vif > FULLY_EXPLAINED, np.inf, vif)


def drop_explained(names: list[str], x: np.ndarray) -> list[tuple[str, float | None, int | None]]:
    """(name, inflation, order of dropping) per feature; those kept have no order, constant ones no inflation."""
    flat = x.max(axis=0) == x.min(axis=0)
    done = [(names[i], None, n) for n, i in enumerate(np.flatnonzero(flat), 1)]
    left = sorted(np.flatnonzero(~flat), key=lambda i: names[i])
    if not left:
        return done
    centred = x - x.mean(axis=0)
    centred = centred[:, left]
    r = np.linalg.qr(centred / np.sqrt((centred ** 2).sum(axis=0)), mode="r")
    while True:
        vif = inflation(r)
        if vif.max() <= MAX_VIF:
            return done + [(names[i], float(v), None) for i, v in zip(left, vif)]
        worst = int(np.flatnonzero(vif >= vif.max() * (1 - TIE))[-1])
        done.append((names[left.pop(worst)], float(vif[worst]), len(done) + 1))
        r = np.delete(r, worst, axis=1)


def lean_model(alpha: float):
    """Score one target's newest row with a model of the earlier ones, on features that no others explain."""
    def fit(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        names, date = list(pdf["names"].iloc[0]), pdf["date"].iloc[-1]
        x, y = np.vstack(pdf["x"].to_numpy()).astype(float), pdf["target1"].to_numpy(dtype=float)
        known = np.isfinite(y[:-1])
        train, label = x[:-1][known], y[:-1][known]
        if not len(label):
            return pd.DataFrame(columns=["target", "date", "pred", "n_train", "features"])
        found = drop_explained(names, train)
        kept = [names.index(name) for name, _, order in found if order is None]
        pred = np.nan
        if len(label) > len(kept):
            # Differences from the first row keep the digits of features far from zero.
            a, row = train[:, kept] - train[0, kept], x[-1, kept] - train[0, kept]
            mean = a.mean(axis=0)
            gram, scale, flat = models.standardized_gram(a.T @ a / len(a), mean, mean + train[0, kept])
            c = np.where(flat, 0.0, a.T @ label / len(a) - mean * label.mean()) / scale
            weights = models.lasso_weights(gram, c, alpha, np.zeros(len(kept)))
            pred = label.mean() + float(weights @ ((row - mean) / scale))
        return pd.DataFrame([{"target": key[0], "date": date, "pred": pred, "n_train": len(label), "features": [
            {"feature": name, "vif": vif, "dropped": order} for name, vif, order in found]}])
    return fit


def lean_predictions(rows: DataFrame, alpha: float = models.ALPHA) -> DataFrame:
    """Per target of complete rows (target, date, names, x, target1): the prediction for its newest row.

    ``features`` lists each feature's inflation and when it was dropped, if it was.  There is no
    prediction without more training rows than features kept.  A target has one row per session.
    """
    fitted = rows.select("target", "date", "names", "x", "target1").groupBy("target").applyInPandas(lean_model(alpha), LEAN_SCHEMA)
    return fitted.withColumn("pred", F.nanvl("pred", F.lit(None)))


def vif_forecast(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Forecast each sector from features that are not collinear, and pick stocks by it.

    Writes under ``out`` (or a new folder under the checkpoint root): ``models``; ``inflation``, each
    feature's variance inflation and order of dropping per target; ``sectors``, ranked by prediction;
    and ``picks``, a pick list to compare with that of the usual forecast.
    """
    base = out or work_dir(spark, "vif_forecast")
    overwrite_snapshot(lean_predictions(features.build_features(spark, root).where("complete")), f"{base}/models")
    fitted = spark.read.parquet(f"{base}/models")
    overwrite_snapshot(fitted.select("target", F.inline("features")), f"{base}/inflation")
    overwrite_snapshot(forecast.rank_two_sided(fitted.select("date", "target", "pred")), f"{base}/sectors")
    selected = forecast.select_extremes(spark.read.parquet(f"{base}/sectors"))
    top = forecast.top_constituents_of(forecast.candidates_for(selected, spark, root), market.liquidity_score(spark, root))
    overwrite_snapshot(forecast.pick_list(selected, top), f"{base}/picks")
    kept = F.transform(F.filter("features", lambda f: f["dropped"].isNull()), lambda f: f["feature"])
    return fitted.select("target", "date", F.array_sort(kept).alias("kept"), "pred")
