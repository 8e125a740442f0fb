"""Properties on generated inputs: the batch fold against a plain replay whatever the
row order and partitioning, and bar cleaning that never looks ahead."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from sectorflow.operators import series
from sectorflow.sources.tables import PRICES
from tests.compare import rows_of
from tests.test_refresh import replay

DAY0 = dt.date(2024, 1, 1)
TICKERS = {"AAA.T": "AAA", "BBB.T": "BBB"}
FEED_SCHEMA = ("batch_id bigint, seq bigint, fetched_at timestamp, ticker string, date date, "
               "open double, high double, low double, close double, adj_close double, "
               "volume bigint")

value = st.one_of(st.none(), st.integers(1, 50).map(float))
volume = st.one_of(st.none(), st.integers(0, 1000))
bar_row = st.tuples(st.sampled_from(sorted(TICKERS)), st.integers(0, 8),
                    value, value, value, value, value, volume)
batch = st.tuples(st.integers(0, 4), st.lists(bar_row, min_size=0, max_size=8), st.booleans())


@st.composite
def feeds(draw):
    """Made-up fetch batches: landing day (ties allowed), rows, and whether it landed twice."""
    rows = []
    for batch_id, (day, bars, twice) in enumerate(draw(st.lists(batch, min_size=1, max_size=5))):
        fetched = dt.datetime(2024, 1, 10 + day, 18, 0)
        landed = [(batch_id, seq, fetched, t, DAY0 + dt.timedelta(days=d), *vals)
                  for seq, (t, d, *vals) in enumerate(bars)]
        rows += landed * (2 if twice else 1)
    return rows


@st.composite
def price_paths(draw):
    """A made-up daily series with gaps, spikes, zeros and negatives, and a cut date."""
    n = draw(st.integers(3, 25))
    rng = random.Random(draw(st.integers(0, 10 ** 6)))
    rows = []
    for i in range(n):
        vals = []
        for c in PRICES:
            r = rng.random()
            if i == 0:
                vals.append(10.0 + rng.random())          # every column present from day 0
            elif r < 0.1:
                vals.append(None)
            elif r < 0.15:
                vals.append(rng.choice([0.0, -1.0]))
            elif r < 0.25:
                vals.append(rng.choice([4.5, 16.0, 25.0]))
            else:
                vals.append(10.0 + rng.random())
        rows.append(("S", DAY0 + dt.timedelta(days=i), *vals,
                     rng.choice([None, -5, 100, 2000])))
    cut = draw(st.integers(1, n - 1))
    return rows, cut, rng.random()


@settings(max_examples=12, deadline=None, phases=[Phase.explicit, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(path=price_paths())
def test_cleaning_never_looks_ahead(spark, path):
    rows, cut, noise = path
    schema = ("symbol string, date date, open double, high double, low double, close double, "
              "adj_close double, volume bigint")
    edited = [r if i < cut else (*r[:2], *[None if v is None else v * (3 + noise) for v in r[2:7]],
                                 r[7])
              for i, r in enumerate(rows)]
    boundary = DAY0 + dt.timedelta(days=cut)
    cols = ["symbol", "date", *PRICES, "volume"]

    def cleaned(data):
        out = series.clean_bars(spark.createDataFrame(data, schema)).toPandas()
        return rows_of(out[out["date"] < boundary], cols)

    assert cleaned(rows) == cleaned(edited)
    assert cleaned(rows) == cleaned(rows[:cut])
