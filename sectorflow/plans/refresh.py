"""Bar refresh jobs: ingest report, validation, history fold, futures merge, CSV export.

The refresh folds landed vendor fetch batches into a stored per-symbol bar
history.  ``refresh_bar_history`` is the incremental step shared by the
batch job and the streaming job: it skips batch ids already applied, folds
the rest after the stored rows, replaces only the touched symbols'
partitions and records what it applied.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.operators import ingest
from sectorflow.plans import market
from sectorflow.session import work_dir
from sectorflow.sources import history
from sectorflow.sources.tables import BAR_VALUES, read_table
from sectorflow.sources.vendor import TICKER_OVERRIDES

FEED_TABLE = "bar_feed"
FEED_COLUMNS = ["batch_id", "seq", "fetched_at", "ticker", "date", *BAR_VALUES]
NIGHT_TICKER = TICKER_OVERRIDES["NIGHTF"]
OUT_COLUMNS = ["symbol", "date", *BAR_VALUES]


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEED_TABLE)


def bar_ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch batch: the tickers that came back empty and the error-budget flag."""
    return ingest.ingest_report(_feed(spark, root))


def validate(spark: SparkSession, root: str) -> DataFrame:
    return ingest.validate_bars(_feed(spark, root), market.vendor_ticker_map(spark, root))


def bar_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row with its validation reasons; bad rows go to a quarantine.

    The validated rows are written once, partitioned by ``ok``: the ``ok=false``
    partition is the quarantine table and ``ok=true`` the clean table.
    """
    folder = f"{work_dir(spark, 'bar_validation')}/bars"
    validate(spark, root).write.mode("overwrite").partitionBy("ok").parquet(folder)
    return spark.read.parquet(folder).select(
        "batch_id", "seq", "ticker", "date", F.col("ok").cast("boolean").alias("ok"), "reasons")


def merge_if_newer_futures(spark: SparkSession, root: str) -> DataFrame:
    """Night-session futures batches folded only when they end later than the store."""
    night = _feed(spark, root).where(F.col("ticker") == NIGHT_TICKER)
    return ingest.merge_if_newer(night)


def refresh_bar_history(spark: SparkSession, feed: DataFrame, ticker_map: DataFrame,
                        base: str) -> None:
    """Fold the not yet applied batches of ``feed`` into the history under ``base``.

    Layout under ``base``: ``store`` (history partitioned by symbol),
    ``applied`` (the ingest report of each applied batch, which is also the
    ledger), ``swapped`` (the refreshes whose rows are in the store) and
    ``staging-*`` (one per refresh).  Rows whose ticker maps to no instrument
    are reported but not stored.

    A refresh counts from the moment its reports are written, in one commit
    after its staged rows.  If the job is lost between that and the swap into
    the store, the next refresh swaps first; if it is lost earlier, the
    batches are folded again from the untouched store.
    """
    store, ledger = f"{base}/store", f"{base}/applied"
    finish_refresh(spark, base)
    tickers = ticker_map.where(F.col("ticker").isNotNull()).select("ticker", "symbol")
    feed = feed.select(*FEED_COLUMNS)
    if history.path_exists(spark, ledger):
        feed = feed.join(spark.read.parquet(ledger).select("batch_id"), "batch_id", "left_anti")
    if feed.isEmpty():
        return
    known = feed.join(tickers, "ticker").drop("symbol")
    stored = history.read_store(spark, store)
    if stored is not None:
        stored = stored.join(known.select("ticker").distinct(), "ticker", "left_semi")
    refresh = f"staging-{uuid.uuid4().hex[:12]}"
    merged = ingest.fold_batches(known, stored).join(tickers, "ticker")
    merged.select(*history.HISTORY_COLUMNS).write.parquet(f"{base}/{refresh}")
    (ingest.ingest_report(feed).withColumn("refresh", F.lit(refresh))
     .write.mode("append").parquet(ledger))
    finish_refresh(spark, base)


def finish_refresh(spark: SparkSession, base: str) -> None:
    """Swap staged rows that are reported but not yet known to be in the store."""
    if not history.path_exists(spark, f"{base}/applied"):
        return
    open_ = spark.read.parquet(f"{base}/applied").select("refresh").distinct()
    if history.path_exists(spark, f"{base}/swapped"):
        open_ = open_.join(spark.read.parquet(f"{base}/swapped"), "refresh", "left_anti")
    for row in open_.collect():  # one at most, as every refresh starts by finishing the last
        history.replace_partitions(spark, f"{base}/{row.refresh}", f"{base}/store")
        spark.createDataFrame([row], "refresh string").write.mode("append").parquet(f"{base}/swapped")


def read_bar_history(spark: SparkSession, base: str) -> DataFrame:
    return history.read_store(spark, f"{base}/store").select(*OUT_COLUMNS)


def bar_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily refresh: every landed batch folded into a new per-symbol history."""
    base = work_dir(spark, "bar_history")
    refresh_bar_history(spark, _feed(spark, root), market.vendor_ticker_map(spark, root), base)
    return read_bar_history(spark, base)


def disagreements(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Values of ``latest`` bars that ``stored`` bars lack or hold differently, one row per field.

    ``kind`` tells a bar that is missing altogether (lost) from one with another value (changed).
    """
    key = ["symbol", "date"]
    both = (latest.select(*key, F.struct(*BAR_VALUES).alias("new"))
            .join(stored.select(*key, F.struct(*BAR_VALUES).alias("old")), key, "left"))
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"old.{c}").cast("double").alias("stored"),
                                F.col(f"new.{c}").cast("double").alias("latest")) for c in BAR_VALUES])
    kind = F.when(F.col("old").isNull(), F.lit("lost")).otherwise(F.lit("changed"))
    return (both.select(*key, kind.alias("kind"), F.explode(fields).alias("v"))
            .where(F.col("v.latest").isNotNull() & ~F.col("v.latest").eqNullSafe(F.col("v.stored")))
            .select(*key, "v.field", "kind", "v.stored", "v.latest"))


def history_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Where the stored bar history no longer agrees with the vendor's last word.

    Stored values are never overwritten by a refresh, so bars stored half-formed, prices revised since
    and bars deleted without a replacement stay wrong until their symbol is fetched anew.  Writes under
    ``out`` (or a new folder under the checkpoint root): ``findings``, and ``refetch``, the symbols to
    fetch in full with their number of findings.
    """
    base = out or work_dir(spark, "history_audit")
    disagreements(bar_history(spark, root), market.latest_fetch_bars(spark, root)).write.mode("overwrite").parquet(f"{base}/findings")
    findings = spark.read.parquet(f"{base}/findings")
    findings.groupBy("symbol").agg(F.count("*").alias("n_findings")).write.mode("overwrite").parquet(f"{base}/refetch")
    return findings


TRAILING_SESSIONS = 6
HISTORY_YEARS = 6


def fetch_plan(instruments: DataFrame, history_days: DataFrame, calendar: DataFrame, as_of: dt.date) -> DataFrame:
    """What the next vendor fetch must ask for, per instrument (symbol, ticker, listed_on).

    ``history_days`` are the stored (symbol, date) pairs and ``calendar`` the session dates.  Holes are
    counted as sessions in a symbol's span less those that have a bar, so no missing row is built.
    The calendar rides along as one array, which every symbol reads.
    """
    sessions = calendar.agg(F.sort_array(F.collect_set("session_date")).alias("sessions"))
    past = F.filter("sessions", lambda s: s <= F.lit(as_of))
    sessions = sessions.withColumn("window", F.coalesce(F.get(past, F.greatest(F.size(past) - TRAILING_SESSIONS, F.lit(0))), F.lit(as_of)))
    bars = history_days.join(instruments.select("symbol", "listed_on"), "symbol").join(
        F.broadcast(calendar.select(F.col("session_date").alias("date"), F.lit(True).alias("open"))), "date", "left")
    stored = bars.groupBy("symbol").agg(
        F.max("date").alias("last_date"), F.count_if(F.col("open") & (F.col("date") >= F.col("listed_on"))).alias("present"))
    plan = instruments.join(stored, "symbol", "left").join(F.broadcast(sessions), how="cross")
    span = F.size(F.filter("sessions", lambda s: s.between(F.col("listed_on"), F.col("last_date"))))
    last = F.col("last_date")
    return plan.select(
        "symbol", "ticker",
        F.when(last.isNull(), F.lit("new")).when(last >= F.col("window"), F.lit("trailing")).otherwise(F.lit("catch_up")).alias("mode"),
        F.when(last.isNull(), F.add_months(F.lit(as_of), -12 * HISTORY_YEARS)).when(last >= F.col("window"), F.col("window")).otherwise(last).alias("start_date"),
        "last_date", F.when(last.isNull(), F.lit(0)).otherwise(span - F.col("present")).cast("bigint").alias("missing"))


def refresh_plan(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """A trailing window, a catch-up or full history for every instrument that the vendor delivers.

    ``as_of`` defaults to the day of the newest landed fetch.
    """
    as_of = as_of or _feed(spark, root).agg(F.to_date(F.max("fetched_at"))).first()[0]
    tickers = market.vendor_ticker_map(spark, root).where("ticker is not null").select("symbol", "ticker")
    instruments = tickers.join(market.instruments(spark, root).select("symbol", "listed_on"), "symbol")
    return fetch_plan(instruments, bar_history(spark, root).select("symbol", "date"), read_table(spark, root, "trading_calendar"), as_of)


def bar_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """The bar history written as one legacy CSV per symbol and read back."""
    folder = f"{work_dir(spark, 'bar_csv')}/bars"
    history.write_symbol_csvs(bar_history(spark, root), folder)
    return history.read_symbol_csvs(spark, folder)


def stream_refresh(spark: SparkSession, landing: str, ticker_map: DataFrame, base: str,
                   checkpoint: str, glob: str | None = None) -> None:
    """Fold landed Parquet batch files into the history as a Structured Stream.

    All landed files form one micro-batch, as a fetch batch may span several
    of them.  Each micro-batch runs ``refresh_bar_history``; the stream's checkpoint
    records which files were consumed and the ledger which batch ids were
    applied, so a restart neither loses nor re-applies a batch.  Runs with
    ``availableNow`` and returns when every landed file is processed.
    """
    schema = spark.read.parquet(landing if glob is None else f"{landing}/{glob}").schema
    reader = spark.readStream.schema(schema)
    if glob is not None:
        reader = reader.option("pathGlobFilter", glob)
    stream = reader.parquet(landing)

    def fold(batch: DataFrame, _epoch: int) -> None:
        refresh_bar_history(batch.sparkSession, batch, ticker_map, base)

    query = (stream.writeStream.foreachBatch(fold)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_bar_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Streaming refresh over the landed feed; the result equals the batch refresh."""
    base = work_dir(spark, "stream_bar_refresh")
    table = f"{root.rstrip('/')}/{FEED_TABLE}.parquet"
    if history.is_directory(spark, table):
        landing, glob = table, None
    else:
        landing, glob = root, f"{FEED_TABLE}.parquet"
    stream_refresh(spark, landing, market.vendor_ticker_map(spark, root), base,
                   f"{base}/checkpoint", glob=glob)
    return read_bar_history(spark, base)
