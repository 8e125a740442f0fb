"""Tables the jobs write: the turnover snapshot, per-date order tables and histories."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorflow.plans import forecast, market, trading
from sectorflow.sources.appended import read_history, write_per_date
from tests.compare import rows_of

EARLY = dt.date(2019, 1, 1)


def assert_same_rows(got: DataFrame, want: DataFrame) -> int:
    got = got.select(*want.columns)
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0
    return want.count()


def test_turnover_snapshot_is_overwritten(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "turnover")
    grid = market.turnover_grid(spark, small_dir, EARLY)
    market.price_cap_turnover(spark, small_dir, EARLY, out=out)
    again = market.price_cap_turnover(spark, small_dir, EARLY, out=out)
    assert again.columns == ["date", "symbol", "turnover"]
    assert assert_same_rows(spark.read.parquet(out), grid) > 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_entry_job_writes_orders_reconciliation_and_summary(spark, request, which, scratch_dir):
    root = request.getfixturevalue(which)
    out = os.path.join(scratch_dir, "entries")
    trading.entry_orders(spark, root, out)
    got = trading.entry_orders(spark, root, out)
    assert got.columns == trading.ENTRY_COLUMNS
    assert assert_same_rows(got, trading.entry_orders_of(spark, root)) > 0
    assert_same_rows(spark.read.parquet(f"{out}/orders"), trading.entry_orders_of(spark, root))
    assert_same_rows(spark.read.parquet(f"{out}/reconciled"), trading.reconcile_acks(spark, root))
    assert_same_rows(spark.read.parquet(f"{out}/summary"), trading.order_summary(spark, root))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_stop_job_writes_ledger_flags_and_unmatched(spark, request, which, scratch_dir):
    root = request.getfixturevalue(which)
    out = os.path.join(scratch_dir, "stops")
    stops = trading.stop_orders(spark, root, out)
    assert stops.columns == trading.STOP_COLUMNS
    ledger = spark.read.parquet(f"{out}/stops")
    assert assert_same_rows(ledger, trading.stop_rows(spark, root)) > 0
    assert ledger.where(F.col("kind") != trading.STOP["kind"]).count() == 0
    assert_same_rows(spark.read.parquet(f"{out}/unmatched"),
                     stops.where("unmatched").select("date", "order_id", "symbol"))

    # The stop_flag update replayed in plain pandas.
    rec = trading.reconcile_acks(spark, root).toPandas()
    stopped = set(zip(*[stops.toPandas()[c] for c in ("date", "symbol")]))
    rec["stop_flag"] = [1 if f == 0 and (d, s) in stopped else f
                        for f, d, s in zip(rec["stop_flag"], rec["date"], rec["symbol"])]
    orders = spark.read.parquet(f"{out}/orders").toPandas()
    assert rows_of(orders, list(rec.columns)) == rows_of(rec, list(rec.columns))
    assert (orders["stop_flag"] == 1).sum() > 0


def test_cancel_job_writes_per_date(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "cancels")
    trading.cancel_orders(spark, small_dir, out)
    got = trading.cancel_orders(spark, small_dir, out)
    want = trading.cancels_for(trading.stop_rows(spark, small_dir),
                               trading.broker_positions(spark, small_dir))
    assert got.columns == trading.CANCEL_COLUMNS
    assert assert_same_rows(spark.read.parquet(out), want) > 0


def test_close_job_appends_history_with_venue_codes(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "closes")
    once = trading.close_orders(spark, small_dir, out)
    assert once.columns == trading.CLOSE_COLUMNS
    trading.close_orders(spark, small_dir, out)
    history = spark.read.parquet(out)
    n = once.count()
    assert n > 0 and history.count() == 2 * n
    assert_same_rows(history.select(*trading.CLOSE_COLUMNS).distinct(), once.distinct())
    venues = {r.venue for r in history.select("venue").distinct().collect()}
    assert not venues & {"東証", "JNX", "Chi-X"}
    assert history.where("order_type != 0 OR price_type != 0 OR condition != 4").count() == 0


def test_ror1_predictions_append_history(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "predictions")
    once = forecast.ror1_predictions(spark, small_dir, out).toPandas()
    forecast.ror1_predictions(spark, small_dir, out)
    history = spark.read.parquet(out).toPandas()
    cols = ["date", "target", "pred"]
    assert len(once) > 0
    assert rows_of(history, cols) == rows_of(pd.concat([once, once]), cols)


def test_forecast_job_writes_its_tables(spark, tiny_dir, scratch_dir):
    out = os.path.join(scratch_dir, "forecast")
    picks = forecast.daily_forecast_picks(spark, tiny_dir, out).toPandas()
    again = forecast.daily_forecast_picks(spark, tiny_dir, out).toPandas()
    assert list(picks.columns) == forecast.PICK_COLUMNS
    assert rows_of(again, list(picks.columns)) == rows_of(picks, list(picks.columns))
    sides = list(picks["side"])
    assert sides == sorted(sides, reverse=True)
    preds = forecast.sector_predictions(spark, tiny_dir).select("date", "target", "pred")
    assert assert_same_rows(spark.read.parquet(f"{out}/predictions"), preds) > 0
    history = spark.read.parquet(f"{out}/prediction_history")
    assert history.count() == 2 * preds.count()
    stored = spark.read.parquet(f"{out}/picks").toPandas()
    assert rows_of(stored, list(picks.columns)) == rows_of(picks, list(picks.columns))
    picked = read_history(spark, f"{out}/pick_history")
    if len(picks) == 0:
        assert picked is None
    else:
        picked = picked.toPandas()
        assert len(picked) == 2 * len(picks) and picked["target1"].isna().all()
    ledger = spark.read.parquet(f"{out}/stop_ledger")
    assert ledger.count() == 0 and ledger.columns == trading.STOP_COLUMNS


def test_table_per_date_without_rows_reads_back_empty(spark, scratch_dir):
    rows = spark.createDataFrame([], "date date, order_id long")
    table = write_per_date(rows, os.path.join(scratch_dir, "orders"), rows)
    assert table.select("date", "order_id").collect() == []


def test_a_day_run_again_without_rows_is_emptied(spark, scratch_dir):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    path = os.path.join(scratch_dir, "orders")

    def run(orders, covered):
        rows = spark.createDataFrame(orders, "date date, order_id long")
        table = write_per_date(rows, path, spark.createDataFrame([(d,) for d in covered], "date date"))
        return sorted((r.date.day, r.order_id) for r in table.collect())

    assert run([(d, i) for i, d in enumerate(days)], days) == [(1, 0), (2, 1), (3, 2)]
    assert run([(days[2], 9)], days[1:]) == [(1, 0), (3, 9)]
    assert run([(days[1], 5)], days[1:2]) == [(1, 0), (2, 5), (3, 9)]
    assert run([], days) == []
