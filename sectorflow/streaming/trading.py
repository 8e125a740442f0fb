"""Structured Streaming forms of the trade-day stop placement and fill watch.

The broker's open-lot snapshots are read as a file stream.  Per-key state
lives in the checkpointed state store, so a restarted query resumes where it
stopped: a (date, symbol) whose stops were emitted is never emitted again,
and an order that was filled or given up leaves state.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sectorflow.plans import trading
from sectorflow.session import work_dir
from sectorflow.sources import broker
from sectorflow.sources.history import is_directory, path_exists

SNAPSHOT_TABLE = "position_snapshots"
STOP_COLUMNS = ["date", "order_id", "symbol", "lot_seq", "side", "trigger", "stop_price"]
LOT_SCHEMA = ("date date, snapshot_ts timestamp_ntz, lot_seq bigint, symbol string, code bigint, "
              "direction string, quantity bigint, entry_price double, venue string, "
              "market_price double, change_pct double")
WARN_SECONDS = 330
EXPIRE_SECONDS = 430


def snapshot_stream(spark: SparkSession, root: str) -> DataFrame:
    """Typed open-lot rows of the snapshot table read as a file stream.

    All files that have landed form one micro-batch, as a snapshot may span several of them.
    """
    table = f"{root.rstrip('/')}/{SNAPSHOT_TABLE}.parquet"
    schema = spark.read.parquet(table).schema
    reader = spark.readStream.schema(schema)
    if is_directory(spark, table):
        raw = reader.parquet(table)
    else:
        raw = reader.option("pathGlobFilter", f"{SNAPSHOT_TABLE}.parquet").parquet(root)
    return broker.positions(raw)


# ------------------------------------------------------------ stops

def _first_snapshot(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
                    ) -> Iterator[pd.DataFrame]:
    """Emit the lots of the first snapshot showing a (date, symbol), once ever."""
    if state.exists:
        return
    pdf = pd.concat(list(pdfs), ignore_index=True)
    if pdf.empty:
        return
    first = pdf[pdf["snapshot_ts"] == pdf["snapshot_ts"].min()]
    state.update((True,))
    yield first


def stream_stops(spark: SparkSession, lots: DataFrame, accepted: DataFrame, sink: str,
                 checkpoint: str) -> None:
    """Stops for the first-snapshot lots of accepted entries, as the lots stream in.

    ``lots`` is a stream of typed open lots; ``accepted`` the static reconciled
    entry orders.  Each micro-batch's stops are written under its epoch id
    with overwrite, so a replayed epoch rewrites the same rows instead of
    adding copies.
    """
    keys = accepted.where(F.col("stop_flag") == 0).select("date", "symbol").distinct()
    firsts = (lots.join(keys, ["date", "symbol"])
              .groupBy("date", "symbol")
              .applyInPandasWithState(_first_snapshot, LOT_SCHEMA, "emitted boolean",
                                      "append", GroupStateTimeout.NoTimeout))

    def emit(batch: DataFrame, epoch: int) -> None:
        stops = trading.stops_for(accepted, batch).select(*STOP_COLUMNS)
        stops.write.mode("overwrite").parquet(f"{sink}/epoch={epoch}")

    query = (firsts.writeStream.foreachBatch(emit)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_stops(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select(*STOP_COLUMNS)


def stream_stop_orders(spark: SparkSession, root: str) -> DataFrame:
    """Stops emitted once per (date, symbol) from the streamed position snapshots."""
    base = work_dir(spark, "stream_stop_orders")
    stream_stops(spark, snapshot_stream(spark, root), trading.reconcile_acks(spark, root),
                 f"{base}/stops", f"{base}/checkpoint")
    return read_stops(spark, f"{base}/stops")


# ------------------------------------------------------------ unfilled orders

FILL_SCHEMA = "date date, order_id bigint, filled_us bigint"


def _moment(seconds: int = 0) -> F.Column:
    """``seconds`` after the placement of a date's entry orders."""
    return F.to_timestamp(F.concat(F.col("date").cast("string"), F.lit(f" {trading.ENTRY_TIME}"))) + F.make_interval(secs=F.lit(seconds))


def _watch_order(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Wait for one order's first fill; give up when event time passes its limit.

    A fill ends the watch, and so does giving up: either way the order leaves state.  A fill that
    only arrives after that is reported all the same, and corrects the record.
    """
    filled, limit = None, None
    if not state.hasTimedOut:
        for pdf in pdfs:
            times = pdf["filled_us"].dropna()
            filled = min([int(times.min())] + [filled] * (filled is not None)) if len(times) else filled
            limits = pdf["limit_ms"].dropna()
            limit = int(limits.iloc[0]) if len(limits) else limit
        if filled is None:
            if state.exists or limit is None:  # waiting already, or only the clock so far
                return
            if limit > state.getCurrentWatermarkMs():
                state.update((True,))
                state.setTimeoutTimestamp(limit)
                return
    if state.exists:
        state.remove()
    yield pd.DataFrame({"date": [key[0]], "order_id": [key[1]], "filled_us": pd.array([filled], dtype="Int64")})


def add_orders(accepted: DataFrame, ledger: str) -> DataFrame:
    """Append the accepted orders (date, order_id, symbol) that the ledger lacks, and return the ledger."""
    spark = accepted.sparkSession
    orders = accepted.where(F.col("stop_flag") == 0).groupBy("date", "order_id").agg(F.min("symbol").alias("symbol"))
    if path_exists(spark, ledger):
        orders = orders.join(spark.read.parquet(ledger), ["date", "order_id"], "left_anti")
    orders.write.mode("append").parquet(ledger)
    return spark.read.parquet(ledger)


def stream_unfilled(spark: SparkSession, lots: DataFrame, accepted: DataFrame, ledger: str,
                    sink: str, checkpoint: str) -> None:
    """Watch accepted orders until their first fill, or until 430 s after placement.

    Orders enter through the appended ``ledger``, so a restart adds only new ones.  Snapshots later
    than an order's limit cannot fill it any more: they are the clock.  Only they carry the event
    time of the watermark, so a fill is never dropped for landing late, in whatever file or order.
    """
    orders = add_orders(accepted, ledger)
    none = F.lit(None).cast("timestamp")
    placed = spark.readStream.schema(orders.schema).parquet(ledger).select(
        "date", "order_id", F.unix_millis(_moment(EXPIRE_SECONDS)).alias("limit_ms"), none.alias("filled"), none.alias("clock"))
    seen, in_time = F.col("snapshot_ts").cast("timestamp"), F.col("snapshot_ts").cast("timestamp") <= _moment(EXPIRE_SECONDS)
    fills = lots.join(orders, ["date", "symbol"]).select(
        "date", "order_id", F.lit(None).cast("bigint").alias("limit_ms"), F.when(in_time, seen).alias("filled"), F.when(~in_time, seen).alias("clock"))
    events = placed.unionByName(fills).withColumn("filled_us", F.unix_micros("filled")).drop("filled").withWatermark("clock", "0 seconds")
    report = events.groupBy("date", "order_id").applyInPandasWithState(
        _watch_order, FILL_SCHEMA, "open boolean", "append", GroupStateTimeout.EventTimeTimeout)
    query = (report.writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_unfilled(spark: SparkSession, ledger: str, sink: str) -> DataFrame:
    """The orders of the ledger without a fill 330 s after placement, by the fills reported so far."""
    fills = spark.read.schema(FILL_SCHEMA).parquet(sink).groupBy("date", "order_id").agg(F.min("filled_us").alias("us"))
    filled = F.timestamp_micros("us")
    late = F.col("us").isNull() | (filled > _moment(WARN_SECONDS))
    return spark.read.parquet(ledger).join(fills, ["date", "order_id"], "left").where(late).select(
        "date", "order_id", "symbol", filled.cast("timestamp_ntz").alias("filled_at"), F.lit(True).alias("warned"), F.col("us").isNull().alias("expired"))


def stream_unfilled_orders(spark: SparkSession, root: str) -> DataFrame:
    """Unfilled-order report computed over the streamed position snapshots."""
    base = work_dir(spark, "stream_unfilled_orders")
    stream_unfilled(spark, snapshot_stream(spark, root), trading.reconcile_acks(spark, root),
                    f"{base}/orders", f"{base}/report", f"{base}/checkpoint")
    return read_unfilled(spark, f"{base}/orders", f"{base}/report")
