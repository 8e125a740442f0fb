"""Append-only histories and the legacy turnover export.

- ``pick_history``: each day's pick list is appended as handed to trading,
  with an empty realised return ``target1``.  The stored rows are never
  rewritten; reading the history fills ``target1`` from the pick's next bar
  once that bar has landed, so a later read sees more filled values.
- ``prediction_history``: every run's sector-model predictions appended as
  ``(date, target, pred)``, the record the sector ranking is audited against.
- ``order_history``: the trade day's end-of-day record.  Entry, stop, cancel
  and close rows are appended as the day produces them, four runs with
  different columns, and read back as one table keyed by
  ``(date, record, order_id)``.
- ``turnover_export``: the date x stock turnover matrix of price-capped
  stocks, written as the wide CSV the stock ranking reads and read back.

Each job appends or writes under ``out``, or under a new folder below the
session's checkpoint root when ``out`` is not given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StructField, StructType

from sectorflow.plans import forecast, market, trading
from sectorflow.session import work_dir
from sectorflow.sources.appended import append_history, read_history, stored_run
from sectorflow.sources.tables import read_table

PICK_COLUMNS = forecast.PICK_COLUMNS

# Record names of the order history, in the order the trade day writes them.
RECORDS = ("entry", "stop", "cancel", "close")

ORDER_COLUMNS = ["date", "record", "order_id", "symbol", "side", "kind", "lot_seq", "quantity",
                 "amount", "margin_type", "stop_flag", "ordered_flag", "stop_price",
                 "cancel_order_id", "order_number", "close_price", "condition", "venue"]



# ---------------------------------------------------------------- picks

def append_picks(picks: DataFrame, path: str) -> None:
    """Append a pick list with an empty realised return."""
    append_history(picks.select(*PICK_COLUMNS, F.lit(None).cast("double").alias("target1")), path)


def filled_picks(history: DataFrame, bars: DataFrame, limit: float = forecast.RETURN_LIMIT) -> DataFrame:
    """History rows with ``target1`` taken from the next bar where still empty."""
    checked = forecast.next_bar_returns(history, bars, limit)
    return checked.select(*PICK_COLUMNS, F.coalesce("target1", "realized").alias("target1"))


def pick_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append every day's saved pick list to the pick history and read it back filled."""
    path = out or work_dir(spark, "pick_history")
    picks = read_table(spark, root, "pick_sheet")
    append_picks(picks, path)
    history = read_history(spark, path)
    if history is None:  # nothing appended yet: an empty history of the same shape
        history = picks.select(*PICK_COLUMNS, F.lit(None).cast("double").alias("target1")).limit(0)
    return filled_picks(history, market.latest_fetch_bars(spark, root))


def prediction_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append the sector models' predictions to the prediction history and read it back."""
    path = out or work_dir(spark, "prediction_history")
    preds = forecast.sector_predictions(spark, root).select("date", "target", "pred")
    append_history(preds, path)
    history = read_history(spark, path, ["date", "target", "pred"])
    return preds.limit(0) if history is None else history


# ---------------------------------------------------------------- orders

def order_records(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The day's entry (with its acknowledgement flags), stop, cancel and close rows."""
    orders = stored_run(trading.entry_orders_of(spark, root), "entries")
    reconciled = trading.reconcile(orders, trading.broker_acks(spark, root))
    stops = stored_run(trading.stop_rows(spark, root, reconciled), "stops")
    lots = trading.broker_positions(spark, root)
    flags = reconciled.select(
        "date", "etf", "slot", "symbol", "stop_flag", "ordered_flag")
    entries = (orders.drop("stop_flag")
               .join(flags, ["date", "etf", "slot", "symbol"]))
    return {
        "entry": entries.select("date", "order_id", "symbol", "side", "kind", "quantity",
                                "amount", "margin_type", "stop_flag", "ordered_flag"),
        "stop": stops.select(
            "date", "order_id", "symbol", "side", "kind", "lot_seq", "quantity", "stop_price",
            "margin_type", "venue", "order_number"),
        "cancel": trading.cancels_for(stops, lots).select(
            "date", "order_id", "cancel_order_id", "symbol", "kind", "order_number"),
        "close": trading.closes_for(lots, orders).select(
            "date", "order_id", "symbol", "side", "kind", "lot_seq", "quantity", "close_price",
            "margin_type", "condition"),
    }


def order_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append the day's order rows record by record and read the merged history back."""
    path = out or work_dir(spark, "order_history")
    records = order_records(spark, root)
    for name in RECORDS:
        append_history(records[name].withColumn("record", F.lit(name)), path)
    history = read_history(spark, path, ORDER_COLUMNS)
    if history is None:  # nothing appended yet: the merged shape of the four records, empty
        shape = records[RECORDS[0]].withColumn("record", F.lit(RECORDS[0]))
        for name in RECORDS[1:]:
            shape = shape.unionByName(records[name].withColumn("record", F.lit(name)),
                                      allowMissingColumns=True)
        history = shape.select(*ORDER_COLUMNS).limit(0)
    return history


# ---------------------------------------------------------------- turnover export

def export_symbols(spark: SparkSession, root: str) -> list[str]:
    """Price-capped stocks in universe order: the export's columns."""
    eligible = market.price_cap_universe(spark, root).select("symbol").join(
        market.instruments(spark, root).select("symbol", "ordinal"), "symbol")
    return [r.symbol for r in eligible.orderBy("ordinal", "symbol").collect()]


def turnover_matrix(turnover: DataFrame, symbols: list[str]) -> DataFrame:
    """Date x stock matrix: one row per spine date, one column per symbol."""
    return (turnover.groupBy("date").pivot("symbol", symbols)
            .agg(F.max("turnover")).select("date", *[F.col(f"`{s}`") for s in symbols]))


def write_turnover_csv(matrix: DataFrame, path: str) -> None:
    """The legacy wide file: ``Date`` then one column per stock, dates ascending."""
    (matrix.withColumnRenamed("date", "Date").orderBy("Date")
     .write.mode("overwrite").option("header", True).option("dateFormat", "yyyy-MM-dd")
     .option("nullValue", "").csv(path))


def read_turnover_csv(spark: SparkSession, path: str, symbols: list[str]) -> DataFrame:
    """The wide file read back with typed columns; the header must match ``symbols``."""
    schema = StructType([StructField("Date", DateType())]
                        + [StructField(s, DoubleType()) for s in symbols])
    raw = (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
           .option("dateFormat", "yyyy-MM-dd").option("nullValue", "").csv(path))
    return raw.withColumnRenamed("Date", "date")


def turnover_export(spark: SparkSession, root: str, out: str | None = None,
                    start: dt.date = market.TURNOVER_START) -> DataFrame:
    """Write the price-capped turnover matrix from ``start`` as the wide CSV and read it back."""
    path = out or work_dir(spark, "turnover_export")
    symbols = export_symbols(spark, root)
    turnover = market.price_cap_turnover(spark, root, start)
    write_turnover_csv(turnover_matrix(turnover, symbols), path)
    return read_turnover_csv(spark, path, symbols)
