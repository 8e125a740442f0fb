"""Trade-day jobs against their reference SQL, plus worked examples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sectorflow.functions.exprs import snap_to_tick
from sectorflow.plans import trading, trading_sql
from tests.compare import assert_same

CASES = [
    (trading.broker_positions, trading_sql.BROKER_POSITIONS_SQL),
    (trading.broker_acks, trading_sql.BROKER_ACKS_SQL),
    (trading.snap_to_tick, trading_sql.SNAP_TO_TICK_SQL),
    (trading.assign_margin_type, trading_sql.ASSIGN_MARGIN_TYPE_SQL),
    (trading.entry_orders, trading_sql.ENTRY_ORDERS_SQL),
    (trading.reconcile_acks, trading_sql.RECONCILE_ACKS_SQL),
    (trading.order_summary, trading_sql.ORDER_SUMMARY_SQL),
    (trading.unprotected_positions, trading_sql.UNPROTECTED_POSITIONS_SQL),
    (trading.stop_orders, trading_sql.STOP_ORDERS_SQL),
    (trading.cancel_orders, trading_sql.CANCEL_ORDERS_SQL),
    (trading.close_orders, trading_sql.CLOSE_ORDERS_SQL),
    (trading.large_mover_counts, trading_sql.LARGE_MOVER_COUNTS_SQL),
    (trading.readiness_gate, trading_sql.READINESS_GATE_SQL),
    (trading.unfilled_orders, trading_sql.UNFILLED_ORDERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    df = job(spark, root)
    assert_same(df, root, sql, df.columns)


def test_tick_grid_examples(spark):
    prices = [994.5, 995.5, 10000.0, 10000.5, 10005.0, 30000.0, 30010.0]
    df = spark.createDataFrame([(p,) for p in prices], "x double")
    got = [r[0] for r in df.select(snap_to_tick("x")).collect()]
    assert got == [994.0, 996.0, 10000.0, 10005.0, 10010.0, 30005.0, 30020.0]


def test_sizing_examples(spark):
    rows = [(c, 100, 3, 4, 1000, True) for c in (1000.0, 2000.0, 4500.0, 14000.0)]
    df = spark.createDataFrame(rows, "last_close double, lot_size long, side int, "
                                     "margin_type int, shortable long, std_sell boolean")
    got = [r.quantity for r in trading.size_entries(df).orderBy("last_close").collect()]
    assert got == [500, 200, 100, 100]


def test_short_cap_moves_or_cuts(spark):
    df = spark.createDataFrame(
        [(1000.0, 100, 1, 4, 300, True), (1000.0, 100, 1, 4, 300, False)],
        "last_close double, lot_size long, side int, margin_type int, shortable long, "
        "std_sell boolean")
    got = sorted((r.margin_type, r.quantity, r.amount)
                 for r in trading.size_entries(df).collect())
    # Moved to standard margin keeps 500 shares; cut keeps day margin at 300, amount unchanged.
    assert got == [(1, 500, 500000.0), (4, 300, 500000.0)]


def test_lot_numbering(spark):
    lots = spark.createDataFrame(
        [("2024-01-04", "1234", 1234, 1, 100, "買建", 1000.0, "JNX", "2024-01-04 09:00:00"),
         ("2024-01-04", "1234", 1234, 2, 100, "買建", 1010.0, "東証", "2024-01-04 09:00:00")],
        "date string, symbol string, code long, lot_seq long, quantity long, direction string, "
        "entry_price double, venue string, ts string"
    ).select(F.to_date("date").alias("date"), "symbol", "code", "lot_seq", "quantity", "direction",
             "entry_price", "venue", F.to_timestamp("ts").alias("snapshot_ts"),
             F.lit(1000.0).alias("market_price"))
    entries = spark.createDataFrame([("2024-01-04", "1234", 0, 4)],
                                    "date string, symbol string, stop_flag int, margin_type int"
                                    ).select(F.to_date("date").alias("date"), "symbol",
                                             "stop_flag", "margin_type")
    got = sorted((r.order_id, r.stop_price, r.venue) for r in trading.stops_for(entries, lots).collect())
    assert got == [(123411, 995.0, "4"), (123412, 995.0, "1")]


def test_last_snapshot_is_found_without_gathering_a_date(spark):
    rows = [("d1", 1, "A"), ("d1", 2, "A"), ("d1", 2, "B"), ("d2", 1, "C"), ("d2", None, "D"), (None, 3, "E")]
    lots = spark.createDataFrame(rows, "date string, snapshot_ts int, symbol string")
    last = trading.last_snapshot_lots(lots)
    assert sorted(r.symbol for r in last.collect()) == ["A", "B", "C", "E"]
    assert "Window" not in last._jdf.queryExecution().executedPlan().toString()
