"""Vendor tickers and typed daily bars from the landed fetch batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorflow.sources.tables import BAR_VALUES

# Series the vendor delivers under a fixed ticker instead of the rule by kind.
TICKER_OVERRIDES = {"US10Y": "10USY.B", "JP10Y": "10JPY.B", "NIGHTF": "NIGHTF.F"}


def vendor_ticker_map(instruments: DataFrame) -> DataFrame:
    """The ticker under which the vendor delivers each instrument's bars.

    Stocks and ETFs are ``<code>.T``, FX pairs ``<symbol>=X``, indices and the
    benchmark ``^<symbol>``, commodities ``<symbol>=F``; the fixed overrides win.
    Columns: symbol, kind, ticker, ordinal.
    """
    overrides = F.create_map(*[F.lit(x) for kv in TICKER_OVERRIDES.items() for x in kv])
    kind, sym = F.col("kind"), F.col("symbol")
    by_kind = (F.when(kind.isin("stock", "etf"),
                      F.concat(F.col("code").cast("string"), F.lit(".T")))
               .when(kind == "fx", F.concat(sym, F.lit("=X")))
               .when(kind.isin("index", "benchmark"), F.concat(F.lit("^"), sym))
               .when(kind == "commodity", F.concat(sym, F.lit("=F"))))
    return instruments.select(
        "symbol", "kind",
        F.coalesce(F.try_element_at(overrides, sym), by_kind).alias("ticker"),
        "ordinal")


def latest_fetch_bars(bar_feed: DataFrame, ticker_map: DataFrame) -> DataFrame:
    """One typed bar per (symbol, date): the most recently fetched version.

    Versions are ordered by (fetched_at, batch_id, seq).  The aggregation keeps
    a partial ``max_by`` on the map side, so the six-fold re-fetch overlap is
    collapsed before the shuffle, and the key includes the date, so a ticker
    that rides in every batch still spreads over many reducers.  Rows whose
    ticker maps to no instrument are dropped; values are copied as landed.
    Columns: symbol, date, open, high, low, close, adj_close, volume.
    """
    latest = (bar_feed
              .groupBy("ticker", "date")
              .agg(F.max_by(F.struct(*BAR_VALUES),
                            F.struct("fetched_at", "batch_id", "seq")).alias("v")))
    tickers = ticker_map.where(F.col("ticker").isNotNull()).select("ticker", "symbol")
    return latest.join(tickers, "ticker").select("symbol", "date", "v.*")


def normalize_bar_time(bars: DataFrame, interval: str, ts_col: str = "ts",
                       exchange_tz: str = "Asia/Tokyo") -> DataFrame:
    """Put bar times on a common clock.

    Intraday bars (any ``interval`` other than ``1d``) carry naive local
    exchange timestamps; they are converted to UTC in ``ts_utc``.  Daily bars
    keep their local exchange ``date`` and get ``ts_utc`` of that session's
    local midnight, so daily and intraday series can be laid side by side.
    """
    if interval == "1d":
        local = F.col("date").cast("timestamp_ntz")
    else:
        local = F.col(ts_col)
    return bars.withColumn(
        "ts_utc", F.convert_timezone(F.lit(exchange_tz), F.lit("UTC"), local))
