"""Streaming trade-day jobs: the final result equals the batch form, also after a restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sectorflow.plans import trading
from sectorflow.sources import broker
from sectorflow.sources.tables import read_table
from sectorflow.streaming import trading as st
from sectorflow.streaming import trading_sql
from tests.compare import assert_same, rows_of

CASES = [
    (st.stream_stop_orders, trading_sql.STREAM_STOP_ORDERS_SQL),
    (st.stream_unfilled_orders, trading_sql.STREAM_UNFILLED_ORDERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    df = job(spark, root)
    assert_same(df, root, sql, df.columns)


def _land_snapshots(spark, root, scratch):
    """Snapshots split by time into two landing files, as a broker poll would land them."""
    snaps = read_table(spark, root, "position_snapshots")
    cut = snaps.agg(F.percentile_approx("snapshot_ts", 0.5)).first()[0]
    parts = [f"{scratch}/p0", f"{scratch}/p1"]
    snaps.where(F.col("snapshot_ts") <= cut).coalesce(1).write.parquet(parts[0])
    snaps.where(F.col("snapshot_ts") > cut).coalesce(1).write.parquet(parts[1])
    landing = f"{scratch}/landing"
    os.makedirs(landing)

    def land(i):
        src = [f for f in os.listdir(parts[i]) if f.endswith(".parquet")][0]
        os.link(os.path.join(parts[i], src), os.path.join(landing, f"snap-{i}.parquet"))
    schema = snaps.schema
    return landing, land, schema


def test_stop_stream_restart_emits_once(spark, small_dir, scratch_dir):
    landing, land, schema = _land_snapshots(spark, small_dir, scratch_dir)
    accepted = trading.reconcile_acks(spark, small_dir)
    sink, ckpt = f"{scratch_dir}/stops", f"{scratch_dir}/ckpt"

    def run():
        lots = broker.positions(spark.readStream.schema(schema)
                                .option("maxFilesPerTrigger", 1).parquet(landing))
        st.stream_stops(spark, lots, accepted, sink, ckpt)
    land(0)
    run()
    land(1)
    run()
    run()
    got = st.read_stops(spark, sink)
    assert got.count() == got.select("date", "order_id").distinct().count()
    want = trading.stop_orders(spark, small_dir).select(*st.STOP_COLUMNS)
    assert rows_of(got.toPandas(), st.STOP_COLUMNS) == rows_of(want.toPandas(), st.STOP_COLUMNS)


LOTS = "date date, snapshot_ts timestamp_ntz, symbol string"


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 2, 1, 0), (2, 0, 3, 1)])
def test_unfilled_orders_whatever_order_the_files_land_in(spark, scratch_dir, order):
    """Fills after 10, 400 and 500 s and never, on two days, each file in a run of its own."""
    days = [dt.date(2024, 6, 5), dt.date(2024, 6, 6)]
    accepted = spark.createDataFrame([(day, str(i), i * 10, 0) for day in days for i in (1, 2, 3, 4)] + [(days[0], "5", 50, 2), (days[0], "1", 10, 0)],
                                     "date date, symbol string, order_id bigint, stop_flag int")

    def poll(day, seconds, *symbols):
        at = dt.datetime.combine(day, dt.time(8, 59, 30)) + dt.timedelta(seconds=seconds)
        return [(day, at, s) for s in symbols]

    files = [poll(days[0], 10, "1") + poll(days[0], 20, "1"), poll(days[0], 400, "1", "2", "5"),
             poll(days[0], 500, "1", "2", "3") + poll(days[0], 900, "3"), poll(days[1], 10, "1") + poll(days[1], 400, "1", "2") + poll(days[1], 500, "3")]
    src, ledger, sink, checkpoint = (f"{scratch_dir}/{n}" for n in ("snaps", "orders", "report", "checkpoint"))
    for i in (*order, None):  # the last run finds no new file
        if i is not None:
            spark.createDataFrame(files[i], LOTS).coalesce(1).write.mode("append").parquet(src)
        st.stream_unfilled(spark, spark.readStream.schema(LOTS).parquet(src), accepted, ledger, sink, checkpoint)
    got = sorted(tuple(r) for r in st.read_unfilled(spark, ledger, sink).collect())
    late = dt.timedelta(hours=8, minutes=59, seconds=30 + 400)
    assert got == [row for day in days for row in (
        (day, 20, "2", dt.datetime.combine(day, dt.time()) + late, True, False), (day, 30, "3", None, True, True), (day, 40, "4", None, True, True))]
    assert spark.read.format("statestore").load(checkpoint).where("value.groupState is not null").count() == 0


def test_snapshot_spread_over_files_gives_every_stop(spark, small_dir, scratch_dir):
    table = f"{scratch_dir}/position_snapshots.parquet"
    read_table(spark, small_dir, "position_snapshots").repartition(5, "lot_seq").write.parquet(table)
    accepted = trading.reconcile_acks(spark, small_dir)
    st.stream_stops(spark, st.snapshot_stream(spark, scratch_dir), accepted, f"{scratch_dir}/stops", f"{scratch_dir}/ckpt")
    want = trading.stop_orders(spark, small_dir).select(*st.STOP_COLUMNS)
    got = st.read_stops(spark, f"{scratch_dir}/stops")
    assert rows_of(got.toPandas(), st.STOP_COLUMNS) == rows_of(want.toPandas(), st.STOP_COLUMNS)
