"""Backtests against plain calculations on small rows and against properties on whole tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from sectorflow.plans import  trading

DAY = dt.date(2024, 1, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


# ------------------------------------------------------------ models on past dates

def walk_rows(spark, n=60, features=4, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, features)) * [0.01, 0.02, 5.0, 1.0] + [0, 0, 26.0, 3.0]
    x[:, 3] = 0.1  # constant
    y = 0.4 * x[:, 0] - 0.2 * x[:, 1] + 0.001 * rng.normal(size=n)
    y[20], y[-1] = np.nan, np.nan
    return x, y, [("t", day(i), x[i].tolist(), None if np.isnan(y[i]) else float(y[i])) for i in range(n)]


WALK = "target string, date date, x array<double>, target1 double"


# ------------------------------------------------------------ stops on past dates


# ------------------------------------------------------------ selection on past dates


# ------------------------------------------------------------ restrictions and orders


def test_review_of_ordered_and_held(spark):
    entries = spark.createDataFrame([(DAY, s, 3, q) for s, q in (("1", 100), ("1", 100), ("2", 100), ("3", 100), ("4", 100))],
                                    "date date, symbol string, side int, quantity long")
    held = [("1", 1, trading.LONG, 200, 10.0, 11.0), ("2", 1, trading.LONG, 50, 10.0, 12.0), ("2", 1, trading.LONG, 50, 10.0, 12.0),
            ("3", 1, trading.LONG, 100, 10.0, 9.0), ("3", 2, trading.LONG, 300, 14.0, None), ("3", 3, trading.SHORT, 10, 5.0, 4.0),
            ("5", 1, "other", 100, 1.0, 1.0), ("4", 1, trading.LONG, None, 1.0, 1.0)]
    lots = spark.createDataFrame([(DAY, *r) for r in held], "date date, symbol string, lot_seq long, direction string, quantity long, entry_price double, market_price double")
    got = sorted(tuple(r)[1:] for r in trading.review(entries, lots).collect())
    assert got == [("1", 3, 200, 200, "filled", 10.0, 200.0), ("2", 3, 100, 50, "partial", 10.0, 100.0), ("3", 1, 0, 10, "unexpected", 5.0, 10.0),
                   ("3", 3, 100, 400, "excess", 13.0, -100.0), ("4", 3, 100, 0, "unfilled", None, None)]
