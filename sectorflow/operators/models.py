"""Per-target sparse linear models: split, standardise, fit, score.

One model is fitted per target (sector ETF) with an L1 penalty and a free
intercept on features z-scored with the training mean and population
deviation.  The work is distributed over rows: each partition reduces its
rows to per-target sufficient statistics (count, sums, cross products), only
those small arrays are shuffled, and each target's solve runs on its summed
statistics.  No task ever holds a target's rows, only a ``k x k`` matrix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sectorflow.functions.exprs import is_finite

ALPHA = 3e-5
TRAIN, SCORE = "train", "score"


def split_train_score(rows: DataFrame, complete: F.Column, target: str = "target",
                      skip_latest: int = 1) -> DataFrame:
    """Per target: discard the newest ``skip_latest`` rows, mark the next one
    ``score`` whatever its values, and earlier rows satisfying ``complete``
    ``train``; other rows drop.
    """
    w = Window.partitionBy(target).orderBy(F.col("date").desc())
    pos = F.row_number().over(w)
    return (rows.withColumn("_pos", pos)
                .where(F.col("_pos") > skip_latest)
                .withColumn("role", F.when(F.col("_pos") == skip_latest + 1, F.lit(SCORE))
                                     .when(complete, F.lit(TRAIN)))
                .where(F.col("role").isNotNull())
                .drop("_pos"))


# ------------------------------------------------------------ one feature

def standardize_one(split: DataFrame, value: str, target: str = "target") -> DataFrame:
    """Z-score ``value`` with each target's training mean and population deviation.

    A zero deviation gives scale 1.  Score rows use the training statistics.
    """
    train_v = F.when((F.col("role") == TRAIN) & is_finite(value), F.col(value))
    w = Window.partitionBy(target)
    mean = F.avg(train_v).over(w)
    sd = F.stddev_pop(train_v).over(w)
    scale = F.when(sd == 0, F.lit(1.0)).otherwise(sd)
    return (split.withColumn("mean", mean).withColumn("scale", scale)
                 .withColumn("z", F.when(is_finite(value),
                                         (F.col(value) - F.col("mean")) / F.col("scale"))))


def fit_lasso_one(std: DataFrame, label: str, alpha: float = ALPHA,
                  target: str = "target") -> DataFrame:
    """Closed-form L1 fit of one standardised feature with a free intercept.

    With ``c = covar_pop(z, y)`` the minimiser of ``RSS / 2n + alpha |w|`` is
    ``sign(c) * max(|c| - alpha, 0)`` and the intercept is ``mean(y)``.
    """
    train = std.where(F.col("role") == TRAIN)
    agg = train.groupBy(target).agg(
        F.count(F.lit(1)).alias("n_train"), F.first("mean").alias("mean"),
        F.first("scale").alias("scale"), F.covar_pop("z", label).alias("c"),
        F.avg(label).alias("intercept"))
    coef = F.signum("c") * F.greatest(F.abs("c") - F.lit(alpha), F.lit(0.0))
    return agg.select(target, "n_train", "mean", "scale", coef.alias("coef"), "intercept")


def score_one(std: DataFrame, models: DataFrame, target: str = "target") -> DataFrame:
    """``intercept + coef * z`` for each target's score row; null z gives null."""
    rows = std.where(F.col("role") == SCORE).select(target, "date", "z")
    return rows.join(models.select(target, "coef", "intercept"), target).select(
        "date", target, (F.col("intercept") + F.col("coef") * F.col("z")).alias("pred"))


# ------------------------------------------------------------ many features

_STATS = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("names", T.ArrayType(T.StringType())),
    T.StructField("n", T.LongType()),
    T.StructField("sx", T.ArrayType(T.DoubleType())),
    T.StructField("sxx", T.ArrayType(T.DoubleType())),
    T.StructField("sy", T.DoubleType()),
    T.StructField("sxy", T.ArrayType(T.DoubleType())),
])

MODEL_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("names", T.ArrayType(T.StringType())),
    T.StructField("mean", T.ArrayType(T.DoubleType())),
    T.StructField("scale", T.ArrayType(T.DoubleType())),
    T.StructField("coef", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("iterations", T.LongType()),
])


def _partial_stats(batches):
    """Reduce one partition's training rows to per-target sums."""
    acc: dict[tuple, list] = {}
    for pdf in batches:
        for (target, names), g in pdf.groupby(
                [pdf["target"], pdf["names"].map(tuple)], sort=False):
            x = np.vstack(g["x"].to_numpy()).astype(float)
            y = g["y"].to_numpy(dtype=float)
            cur = acc.get((target, names))
            part = [len(y), x.sum(0), x.T @ x, y.sum(), x.T @ y]
            acc[(target, names)] = part if cur is None else [a + b for a, b in zip(cur, part)]
    if acc:
        yield pd.DataFrame([
            {"target": t, "names": list(nm), "n": int(n), "sx": sx.tolist(),
             "sxx": sxx.ravel().tolist(), "sy": float(sy), "sxy": sxy.tolist()}
            for (t, nm), (n, sx, sxx, sy, sxy) in acc.items()])


def _active_set(gram: np.ndarray, c: np.ndarray, alpha: float, w0: np.ndarray,
                max_steps: int | None = None) -> np.ndarray | None:
    """Exact minimiser of ``w'Gw / 2 - c'w + alpha |w|_1`` by a primal active-set method.

    From ``w0``, repeatedly solve ``G_AA w_A = c_A - alpha s_A`` on the support
    ``A`` with signs ``s``; step towards it, dropping a coordinate that would
    change sign, and when the step completes add the inactive coordinate that
    violates ``|c_j - G_j w| <= alpha`` most.  Returns None if a system is
    singular or the step budget runs out, so the caller can fall back.
    """
    k = len(c)
    usable = np.diag(gram) > 0
    w = np.where(usable, w0, 0.0)
    signs = np.sign(w)
    budget = max_steps or 20 * k + 20
    for _ in range(budget):
        active = np.flatnonzero(signs)
        if active.size:
            try:
                target = np.linalg.solve(gram[np.ix_(active, active)],
                                         c[active] - alpha * signs[active])
            except np.linalg.LinAlgError:
                return None
            cur = w[active]
            flips = np.flatnonzero(np.sign(target) != signs[active])
            if flips.size:
                ratios = cur[flips] / (cur[flips] - target[flips])
                i = int(np.argmin(ratios))
                t = float(np.clip(ratios[i], 0.0, 1.0))
                w[active] = cur + t * (target - cur)
                dropped = active[flips[i]]
                w[dropped] = 0.0
                signs[dropped] = 0.0
                continue
            w[active] = target
        grad = c - gram @ w
        slack = np.where(usable & (signs == 0), np.abs(grad) - alpha, -np.inf)
        j = int(np.argmax(slack))
        if slack[j] <= alpha * 1e-9 + 1e-15:
            return w
        signs[j] = np.sign(grad[j])
    return None


def _coordinate_descent(gram: np.ndarray, c: np.ndarray, alpha: float,
                        tol: float = 1e-12, max_iter: int = 100000,
                        warm_sweeps: int = 200) -> tuple[np.ndarray, int]:
    """Minimise ``w'Gw / 2 - c'w + alpha |w|_1``.

    A short run of cyclic coordinate descent (``G w`` kept up to date column
    by column) finds the support; the active-set method then finishes at the
    exact optimum.  If it cannot, coordinate descent continues to ``tol``.
    """
    k = len(c)
    w = np.zeros(k)
    gw = np.zeros(k)
    diag = np.diag(gram).copy()
    it = 0
    for it in range(1, max_iter + 1):
        max_step = 0.0
        for j in range(k):
            if diag[j] <= 0:
                continue
            rho = c[j] - gw[j] + diag[j] * w[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / diag[j]
            step = new - w[j]
            if step != 0.0:
                gw += step * gram[:, j]
                w[j] = new
                max_step = max(max_step, abs(step))
        if max_step < tol:
            break
        if it == warm_sweeps or (it < warm_sweeps and max_step < 1e-6):
            exact = _active_set(gram, c, alpha, w)
            if exact is not None:
                return exact, it
            warm_sweeps = -1
    return w, it


def standardized_gram(second: np.ndarray, mean: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Correlations of features from their second moments and means, their scales, and which are constant.

    The difference of large sums leaves rounding noise where a feature is constant, which shows
    against the features' ``size``.
    """
    cov = second - np.outer(mean, mean)
    var = np.clip(np.diag(cov), 0.0, None)
    flat = var <= 1e-12 * size ** 2
    cov[flat, :] = cov[:, flat] = 0.0
    sd = np.where(flat, 0.0, np.sqrt(var))
    scale = np.where(sd == 0, 1.0, sd)
    return cov / np.outer(scale, scale), scale, flat


def lasso_weights(gram: np.ndarray, c: np.ndarray, alpha: float, start: np.ndarray) -> np.ndarray:
    """The minimiser of ``w'Gw / 2 - c'w + alpha |w|_1``, from a nearby ``start``."""
    exact = _active_set(gram, c, alpha, start)
    return exact if exact is not None else _coordinate_descent(gram, c, alpha)[0]


def _solve(alpha: float):
    def solve(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        names = list(pdf["names"].iloc[0])
        k = len(names)
        n = int(pdf["n"].sum())
        sx = np.sum(np.vstack(pdf["sx"].to_numpy()), axis=0)
        sxx = np.sum(np.vstack(pdf["sxx"].to_numpy()), axis=0).reshape(k, k)
        sy = float(pdf["sy"].sum())
        sxy = np.sum(np.vstack(pdf["sxy"].to_numpy()), axis=0)
        mean = sx / n
        gram, scale, flat = standardized_gram(sxx / n, mean, mean)
        my = sy / n
        c = np.where(flat, 0.0, sxy / n - mean * my) / scale
        w, it = _coordinate_descent(gram, c, alpha)
        return pd.DataFrame([{
            "target": key[0], "n_train": n, "names": names, "mean": mean.tolist(),
            "scale": scale.tolist(), "coef": w.tolist(), "intercept": my, "iterations": it}])
    return solve


def fit_lasso(train: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """One L1-penalised model per target from rows ``(target, names, x, y)``.

    Minimises ``RSS / (2n) + alpha * |coef|_1`` on features z-scored with the
    training mean and population deviation (scale 1 for a constant feature),
    with a free intercept, which is the training mean of ``y`` because the
    standardised features have mean zero.
    """
    stats = train.select("target", "names", "x", "y").mapInPandas(_partial_stats, _STATS)
    return stats.groupBy("target").applyInPandas(_solve(alpha), MODEL_SCHEMA)


def score(rows: DataFrame, models: DataFrame) -> DataFrame:
    """``intercept + sum(coef * (x - mean) / scale)`` per row; null if any x is null."""
    m = models.select("target", F.col("names").alias("_m_names"), F.col("mean").alias("_mean"),
                      F.col("scale").alias("_scale"), "coef", "intercept")
    z = F.zip_with(F.zip_with("x", "_mean", lambda a, b: a - b), "_scale", lambda a, b: a / b)
    dot = F.aggregate(F.zip_with(z, "coef", lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
    same = F.col("names") == F.col("_m_names")
    return rows.join(m, "target").select(
        "date", "target", F.when(same, F.col("intercept") + dot).alias("pred"))
