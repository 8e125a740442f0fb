"""Market-data jobs over a workload folder: typed bars, cleaning and series.

Each public function takes ``(spark, root)`` where ``root`` is the folder that
holds the landed tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorflow.functions.exprs import round4, safe_ratio, ratio_change, forward_fill
from sectorflow.operators import series
from sectorflow.session import materialize
from sectorflow.sources.appended import overwrite_snapshot, read_table_at
from sectorflow.sources import universe, vendor
from sectorflow.sources.tables import PRICES, read_table

BAR_TABLES = ("bar_feed", "instruments", "sector_etfs")
BENCHMARK = "BMKIDX"
OUTSIDE_KINDS = ("fx", "index", "commodity", "yield", "future")
MODEL_KINDS = ("etf", *OUTSIDE_KINDS)
NIGHT_FUTURE = "NIGHTF"
PRICE_CAP = 15000.0
EXCHANGE_UTC_OFFSET = 9  # hours
TURNOVER_START = dt.date(2023, 1, 1)
TURNOVER_COLUMNS = ["date", "symbol", "turnover"]


# ---------------------------------------------------------------- inputs

def instruments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "instruments")


def symbols_of_kind(spark: SparkSession, root: str, *kinds: str) -> DataFrame:
    return instruments(spark, root).where(F.col("kind").isin(*kinds)).select("symbol")


def vendor_ticker_map(spark: SparkSession, root: str) -> DataFrame:
    """Every instrument with the ticker the vendor delivers its bars under."""
    return vendor.vendor_ticker_map(instruments(spark, root))


def stored_once(spark: SparkSession, root: str, name: str, build, *params) -> DataFrame:
    """A shared result over the landed bars, computed again when new bars or instruments land."""
    return materialize(spark, (root, name, *params), build,
                       [f"{root.rstrip('/')}/{table}.parquet" for table in BAR_TABLES])


def latest_fetch_bars(spark: SparkSession, root: str) -> DataFrame:
    """Typed daily bars per symbol, the most recently fetched version of each.

    Stored until new bars land: every later job starts from this table.
    """
    return stored_once(spark, root, "latest_fetch_bars", lambda: vendor.latest_fetch_bars(
        read_table(spark, root, "bar_feed"), vendor.vendor_ticker_map(instruments(spark, root))))


def bars_of(spark: SparkSession, root: str, symbols: DataFrame) -> DataFrame:
    """Uncleaned bars restricted to ``symbols`` (a semi join, so no duplication)."""
    return latest_fetch_bars(spark, root).join(symbols, "symbol", "left_semi")


def series_bars(spark: SparkSession, root: str, *symbols: str) -> DataFrame:
    """Uncleaned bars of a few named series, read from the feed with a filter on their tickers."""
    tickers = vendor_ticker_map(spark, root).where(F.col("symbol").isin(*symbols) & F.col("ticker").isNotNull())
    names = [row.ticker for row in tickers.select("ticker").distinct().collect()]  # one per named series
    return vendor.latest_fetch_bars(
        read_table(spark, root, "bar_feed").where(F.col("ticker").isin(names)), tickers)


def clean_bars(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned daily bars of every symbol, stored until new bars land.

    Cleaning is per symbol, so any subset of symbols is a semi join of this.
    """
    return stored_once(spark, root, "clean_bars",
                       lambda: series.clean_bars(latest_fetch_bars(spark, root)))


def model_symbols(spark: SparkSession, root: str) -> DataFrame:
    """The series the sector models read: sector ETFs and the outside series."""
    etfs = read_table(spark, root, "sector_etfs").select(F.col("etf").alias("symbol"))
    return symbols_of_kind(spark, root, *MODEL_KINDS).unionByName(etfs).distinct()


def model_clean_bars(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned bars of the model series only, stored until new bars land.

    Cleaning is per symbol, so restricting the bars first (a semi join to a
    small dimension, below every window) gives the same rows as cleaning the
    whole universe and then filtering, without cleaning every stock.
    """
    return stored_once(spark, root, "model_clean_bars", lambda: series.clean_bars(
        bars_of(spark, root, model_symbols(spark, root))))


def clean_bars_of(spark: SparkSession, root: str, symbols: DataFrame) -> DataFrame:
    """Cleaned bars of ``symbols``, which must be model series (sector ETFs, outside series)."""
    return model_clean_bars(spark, root).join(symbols, "symbol", "left_semi")


def clean_bars_of_kind(spark: SparkSession, root: str, *kinds: str) -> DataFrame:
    """Cleaned bars of the model series of the given kinds."""
    return clean_bars_of(spark, root, symbols_of_kind(spark, root, *kinds))


def read_universe(spark: SparkSession, root: str) -> DataFrame:
    """The lists of the hand-kept universe file, each in file order."""
    return universe.split_universe(read_table(spark, root, "universe_file"))


# ---------------------------------------------------------------- series

def pct_change_returns(spark: SparkSession, root: str) -> DataFrame:
    """One-row close return of cleaned bars; a gap gives zero."""
    return series.pct_change(clean_bars(spark, root)).select("symbol", "date", "ror_1")


def sma_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Deviation of the cleaned close from its 20-row mean, 4 decimals."""
    return series.sma_deviation(clean_bars(spark, root)).select("symbol", "date", "diffma_20")


def benchmark_bars(spark: SparkSession, root: str) -> DataFrame:
    return series_bars(spark, root, BENCHMARK)


def benchmark_series(spark: SparkSession, root: str) -> DataFrame:
    """The uncleaned benchmark's day return, return, SMA deviation and volatility."""
    b = benchmark_bars(spark, root)
    b = series.pct_change(b, "close", "bench_ror")
    b = series.sma_deviation(b, "close", 20, "tpx_diffma_20")
    b = series.rolling_std(b, "bench_ror", 20, "tpx_ror_1_std_20")
    return b.select(
        "date",
        safe_ratio(F.col("close") - F.col("open"), F.col("open")).alias("tpx_day_r"),
        "bench_ror", "tpx_diffma_20", "tpx_ror_1_std_20")


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-row sample deviation of the benchmark's one-row return."""
    return benchmark_series(spark, root).select("date", F.col("tpx_ror_1_std_20").alias("vol_20"))


def intraday_returns(spark: SparkSession, root: str) -> DataFrame:
    """Open-to-close, -low and -high returns of each uncleaned bar."""
    return series.intraday_returns(latest_fetch_bars(spark, root))


def etf_clean_bars(spark: SparkSession, root: str) -> DataFrame:
    return clean_bars_of_kind(spark, root, "etf")


def next_bar_label(spark: SparkSession, root: str) -> DataFrame:
    """Each ETF's next cleaned bar open-to-close return."""
    return series.next_bar_label(etf_clean_bars(spark, root)).select("symbol", "date", "target1")


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Weekday and ISO week of each cleaned ETF bar date."""
    return series.calendar_features(etf_clean_bars(spark, root)).select(
        "symbol", "date", "weekday", "week_of_year")


def night_session_realign(spark: SparkSession, root: str) -> DataFrame:
    """Night-session futures bars re-dated to the prior trading day."""
    return series.realign_to_next_row(
        series_bars(spark, root, NIGHT_FUTURE), ["open", "high", "low", "close", "volume"])


def normalize_bar_time(spark: SparkSession, root: str) -> DataFrame:
    """Landed bars with their local fetch time and the same instant in UTC.

    Daily bars keep their local exchange ``date``; the fetch timestamp is an
    intraday local time and is converted to UTC.
    """
    feed = read_table(spark, root, "bar_feed")
    tickers = vendor_ticker_map(spark, root).select("ticker", "symbol")
    landed = feed.join(tickers, "ticker").select("symbol", "date", "fetched_at")
    daily = vendor.normalize_bar_time(landed, "1d").withColumnRenamed("ts_utc", "session_start_utc")
    return vendor.normalize_bar_time(daily, "intraday", "fetched_at").withColumnRenamed(
        "ts_utc", "fetched_at_utc").distinct()


# ---------------------------------------------------------------- turnover

def daily_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Traded value, volume times close, of every stock bar (uncleaned)."""
    stocks = symbols_of_kind(spark, root, "stock")
    return bars_of(spark, root, stocks).select(
        "symbol", "date", (F.col("volume") * F.col("close")).cast("double").alias("turnover"))


def price_cap_universe(spark: SparkSession, root: str, cap: float = PRICE_CAP) -> DataFrame:
    """Stocks whose latest close is strictly below the price cap."""
    stocks = symbols_of_kind(spark, root, "stock")
    latest = (bars_of(spark, root, stocks).groupBy("symbol")
              .agg(F.max("date").alias("last_date"),
                   F.max_by("close", "date").alias("last_close")))
    return latest.where(F.col("last_close") < cap)


def price_cap_turnover(spark: SparkSession, root: str, start: dt.date = TURNOVER_START,
                       cap: float = PRICE_CAP, out: str | None = None) -> DataFrame:
    """The turnover snapshot: ``turnover_grid`` overwritten as a table and read back.

    With ``out`` the snapshot is (over)written there.  Otherwise it is written
    once per run under the checkpoint root, and the ranking jobs of the same
    run read that stored table instead of recomputing the grid.
    """
    if out is not None:
        overwrite_snapshot(turnover_grid(spark, root, start, cap), out)
        return read_table_at(spark, out, TURNOVER_COLUMNS)
    return stored_once(spark, root, "price_cap_turnover", lambda: turnover_grid(spark, root, start, cap),
                       start, cap).select(*TURNOVER_COLUMNS)


def turnover_grid(spark: SparkSession, root: str, start: dt.date = TURNOVER_START,
                  cap: float = PRICE_CAP) -> DataFrame:
    """Turnover of price-capped stocks on the dates of the first eligible stock.

    The spine is the bar dates on or after ``start`` of the eligible stock with
    the smallest universe ordinal.  The result is the dense (date, stock) grid
    in long form.  The spine is bounded by the trading calendar, not by the
    data volume: it is folded into a one-row array on the executors, attached
    to every eligible stock and exploded, then the bars join on the full key.
    """
    eligible = price_cap_universe(spark, root, cap).select("symbol").join(
        instruments(spark, root).select("symbol", "ordinal"), "symbol")
    first = eligible.agg(F.min_by("symbol", "ordinal").alias("symbol"))
    bars = latest_fetch_bars(spark, root).where(F.col("date") >= F.lit(start))
    spine = bars.join(first, "symbol").agg(F.collect_set("date").alias("spine"))
    grid = (eligible.join(F.broadcast(spine), how="cross")
            .select("symbol", F.explode("spine").alias("date")))
    turnover = bars.select("symbol", "date",
                           (F.col("volume") * F.col("close")).cast("double").alias("turnover"))
    return grid.join(turnover, ["symbol", "date"], "left").select("date", "symbol", "turnover")


def liquidity_score(spark: SparkSession, root: str, start: dt.date = TURNOVER_START) -> DataFrame:
    """Turnover level, its one-row change and its deviation from a 20-row mean."""
    return liquidity_metrics(price_cap_turnover(spark, root, start))


LIQUIDITY_METRICS = ["vol_value", "vol_value_ror", "vol_value_diffma20"]


def liquidity_metrics(t: DataFrame) -> DataFrame:
    """The liquidity metrics of (date, symbol, turnover) rows, each from that date and earlier ones."""
    w = series.by_symbol()
    frame = w.rowsBetween(-19, 0)
    f = forward_fill("turnover", w)
    mean20 = F.when(F.count("turnover").over(frame) == 20, F.avg("turnover").over(frame))
    t = t.withColumn("_f", f).withColumn("_m", mean20)
    return t.select(
        "date", "symbol",
        F.col("turnover").alias("vol_value"),
        ratio_change(F.col("_f"), F.lag("_f").over(w)).alias("vol_value_ror"),
        round4(safe_ratio(F.col("turnover") - F.col("_m"), F.col("_m"))).alias("vol_value_diffma20"))
