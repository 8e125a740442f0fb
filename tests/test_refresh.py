"""Bar refresh jobs: SQL where it can state the result, a brute-force replay where it cannot."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from sectorflow.plans import market, refresh, refresh_sql
from sectorflow.sources import history
from sectorflow.sources.tables import BAR_VALUES, read_table
from tests.compare import assert_same, rows_of

CASES = [
    (refresh.bar_ingest_report, refresh_sql.BAR_INGEST_REPORT_SQL),
    (refresh.bar_validation, refresh_sql.BAR_VALIDATION_SQL),
    (refresh.merge_if_newer_futures, refresh_sql.MERGE_IF_NEWER_FUTURES_SQL),
]

COLS = ["symbol", "date", *BAR_VALUES]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    df = job(spark, root)
    assert_same(df, root, sql, df.columns)


def _null(v):
    return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NA


def replay(feed: pd.DataFrame, tickers: dict) -> list[tuple]:
    """The refresh rules applied literally, one batch at a time, in plain Python."""
    order = feed.groupby("batch_id")["fetched_at"].min().reset_index()
    order = order.sort_values(["fetched_at", "batch_id"])
    hist: dict = {}
    for batch_id in order["batch_id"]:
        rows = feed[feed["batch_id"] == batch_id]
        noted = set(rows["ticker"])
        latest: dict = {}
        for rec in rows.sort_values("seq").itertuples(index=False):
            vals = [getattr(rec, c) for c in BAR_VALUES]
            vals = [None if _null(v) else v for v in vals]
            if all(v is None for v in vals):
                continue
            latest[(rec.ticker, rec.date)] = vals
        for t in noted:
            if hist.get(t):
                del hist[t][max(hist[t])]
        for (t, d), vals in latest.items():
            cur = hist.setdefault(t, {}).get(d)
            hist[t][d] = vals if cur is None else [c if c is not None else v
                                                   for c, v in zip(cur, vals)]
    out = pd.DataFrame(
        [(tickers[t], d, *vals) for t, days in hist.items() if t in tickers
         for d, vals in days.items()], columns=COLS)
    return rows_of(out, COLS)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_history_equals_replay(spark, request, which):
    root = request.getfixturevalue(which)
    feed = read_table(spark, root, "bar_feed").toPandas()
    tickers = {r["ticker"]: r["symbol"] for r in market.vendor_ticker_map(spark, root).collect()
               if r["ticker"] is not None}
    got = rows_of(refresh.bar_history(spark, root).toPandas(), COLS)
    assert got == replay(feed, tickers)


def test_reapplying_newest_bars_changes_nothing(spark, small_dir, scratch_dir):
    tickers = market.vendor_ticker_map(spark, small_dir)
    base = f"{scratch_dir}/hist"
    refresh.refresh_bar_history(spark, read_table(spark, small_dir, "bar_feed"), tickers, base)
    before = rows_of(refresh.read_bar_history(spark, base).toPandas(), COLS)
    stored = spark.read.parquet(f"{base}/store")
    newest = stored.groupBy("ticker").agg(F.max("date").alias("date"))
    again = (stored.join(newest, ["ticker", "date"])
             .select(F.lit(10 ** 9).cast("bigint").alias("batch_id"),
                     F.lit(1).cast("bigint").alias("seq"),
                     F.to_timestamp(F.lit("2100-01-01 00:00:00")).alias("fetched_at"),
                     "ticker", "date", *BAR_VALUES))
    refresh.refresh_bar_history(spark, again, tickers, base)
    assert rows_of(refresh.read_bar_history(spark, base).toPandas(), COLS) == before


def _land(parts, landing, i):
    os.makedirs(landing, exist_ok=True)
    src = [f for f in os.listdir(parts[i]) if f.endswith(".parquet")][0]
    os.link(os.path.join(parts[i], src), os.path.join(landing, f"batch-{i}.parquet"))


def test_stream_over_table_equals_batch(spark, odd_dir):
    want = rows_of(refresh.bar_history(spark, odd_dir).toPandas(), COLS)
    assert rows_of(refresh.stream_bar_refresh(spark, odd_dir).toPandas(), COLS) == want


def test_csv_export_round_trip(spark, odd_dir):
    back = refresh.bar_csv_export(spark, odd_dir)
    assert dict(back.dtypes) == dict(refresh.bar_history(spark, odd_dir).dtypes)
    want = rows_of(refresh.bar_history(spark, odd_dir).toPandas(), COLS)
    assert rows_of(back.toPandas(), COLS) == want


def test_batches_spread_over_files_are_folded_whole(spark, small_dir, scratch_dir):
    landing = f"{scratch_dir}/feed"
    read_table(spark, small_dir, "bar_feed").repartition(3, "seq").write.parquet(landing)
    refresh.stream_refresh(spark, landing, market.vendor_ticker_map(spark, small_dir), scratch_dir, f"{scratch_dir}/ckpt")
    want = rows_of(refresh.bar_history(spark, small_dir).toPandas(), COLS)
    assert rows_of(refresh.read_bar_history(spark, scratch_dir).toPandas(), COLS) == want


def landed(spark, folder, rows):
    """A made-up feed of (batch, day, ticker, close), with two instruments of all-digit symbols."""
    spark.createDataFrame(
        [(b, i, dt.datetime(2024, 1, 1 + b), t, dt.date(2024, 1, day), c, c, c, c, c, 10)
         for i, (b, day, t, c) in enumerate(rows)],
        "batch_id long, seq long, fetched_at timestamp_ntz, ticker string, date date, open double, high double, "
        "low double, close double, adj_close double, volume long").write.mode("append").parquet(f"{folder}/bar_feed.parquet")
    if not os.path.exists(f"{folder}/instruments.parquet"):
        spark.createDataFrame([("1301", "stock", "1301", 1), ("1302", "stock", "1302", 2)],
                              "symbol string, kind string, code string, ordinal int").write.parquet(f"{folder}/instruments.parquet")


def test_new_bars_are_seen_in_the_same_session(spark, scratch_dir):
    landed(spark, scratch_dir, [(1, 2, "1301.T", 5.0)])
    assert market.latest_fetch_bars(spark, scratch_dir).count() == 1
    landed(spark, scratch_dir, [(2, 3, "1301.T", 6.0)])
    assert sorted(r.close for r in market.latest_fetch_bars(spark, scratch_dir).collect()) == [5.0, 6.0]


def test_refresh_lost_before_the_swap_is_finished_by_the_next(spark, scratch_dir, monkeypatch):
    landed(spark, scratch_dir, [(1, 2, "1301.T", 5.0), (1, 3, "1301.T", 6.0), (2, 4, "1301.T", 7.0), (2, 4, "unknown", 1.0)])
    tickers = market.vendor_ticker_map(spark, scratch_dir)
    feed = spark.read.parquet(f"{scratch_dir}/bar_feed.parquet")
    refresh.refresh_bar_history(spark, feed.where("batch_id = 1"), tickers, f"{scratch_dir}/lost")

    def lost(*args):
        raise RuntimeError("lost")

    with monkeypatch.context() as patch:
        patch.setattr(history, "replace_partitions", lost)
        with pytest.raises(RuntimeError):
            refresh.refresh_bar_history(spark, feed, tickers, f"{scratch_dir}/lost")
    refresh.refresh_bar_history(spark, feed, tickers, f"{scratch_dir}/lost")
    got = refresh.read_bar_history(spark, f"{scratch_dir}/lost")
    want = refresh.bar_history(spark, scratch_dir)
    assert got.schema["symbol"].dataType.simpleString() == "string"
    assert sorted(got.collect()) == sorted(want.collect()) and want.count() > 0
    reports = spark.read.parquet(f"{scratch_dir}/lost/applied").drop("refresh")
    assert sorted(reports.collect()) == sorted(refresh.bar_ingest_report(spark, scratch_dir).collect())
