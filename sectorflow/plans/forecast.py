"""Forecast jobs: per-sector models, sector ranking and stock selection.

The chain is ``bars -> clean -> features -> split -> standardise -> fit ->
score -> rank sectors -> extreme sectors -> candidates -> top stocks -> pick
list``.  Every step is one plan over all targets and dates; the only Python
stage is the per-target solve of the many-feature model, which sees summed
statistics, never rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorflow.functions.exprs import BUY, SELL, is_finite, safe_ratio
from sectorflow.operators import models, series
from sectorflow.plans import features, market, restrictions, trading
from sectorflow.session import work_dir
from sectorflow.sources.appended import append_history, overwrite_snapshot, stored_run
from sectorflow.sources.tables import read_table

TOP_SECTORS = 3
TOP_STOCKS = 3
RETURN_LIMIT = 0.01


# ------------------------------------------------------------ one-feature models

def ror1_rows(spark: SparkSession, root: str) -> DataFrame:
    bars = market.etf_clean_bars(spark, root)
    rows = series.next_bar_label(series.pct_change(bars, "close", "ror_1"))
    return rows.select(F.col("symbol").alias("target"), "date", "ror_1", "target1")


def ror1_training_split(spark: SparkSession, root: str) -> DataFrame:
    """Newest row discarded, next newest scored, earlier complete rows trained on."""
    complete = is_finite("ror_1") & is_finite("target1")
    return models.split_train_score(ror1_rows(spark, root), complete).select(
        "target", "date", "role", "ror_1", "target1")


def ror1_standardize(spark: SparkSession, root: str) -> DataFrame:
    """The one-bar return z-scored with each target's training mean and deviation."""
    std = models.standardize_one(ror1_training_split(spark, root), "ror_1")
    return std.select("target", "date", "role", "z", "mean", "scale")


def _ror1_std_with_label(spark: SparkSession, root: str) -> DataFrame:
    return models.standardize_one(ror1_training_split(spark, root), "ror_1")


def ror1_lasso_models(spark: SparkSession, root: str) -> DataFrame:
    """One L1 model per sector ETF on its standardised one-bar return."""
    return models.fit_lasso_one(_ror1_std_with_label(spark, root), "target1")


def ror1_prediction_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each sector ETF's score row scored with its one-feature model."""
    std = _ror1_std_with_label(spark, root)
    return models.score_one(std, models.fit_lasso_one(std, "target1"))


def ror1_predictions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Forecast step: score every sector ETF and append the scores to the prediction history.

    The history lives under ``out`` (or a new folder under the checkpoint
    root) and keeps every run.  Returns this run's predictions.
    """
    path = out or work_dir(spark, "ror1_prediction_history")
    preds = stored_run(ror1_prediction_rows(spark, root), "ror1_predictions")
    append_history(preds.select("date", "target", "pred"), path)
    return preds


# ------------------------------------------------------------ many-feature models

def sector_split(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows split into train and score roles, materialised once per run."""
    def build():
        rows = features.build_features(spark, root)
        complete = F.col("complete") & is_finite("target1")
        return models.split_train_score(rows, complete)
    return market.stored_once(spark, root, "sector_split", build)


def sector_lasso_models(spark: SparkSession, root: str) -> DataFrame:
    """One L1 model per sector ETF on all its standardised features."""
    train = (sector_split(spark, root).where(F.col("role") == models.TRAIN)
             .select("target", "names", "x", F.col("target1").alias("y")))
    return models.fit_lasso(train)


def sector_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Each sector ETF's score row scored with its many-feature model."""
    split = sector_split(spark, root)
    train = (split.where(F.col("role") == models.TRAIN)
             .select("target", "names", "x", F.col("target1").alias("y")))
    fitted = models.fit_lasso(train)
    return models.score(split.where(F.col("role") == models.SCORE), fitted)


# ------------------------------------------------------------ selection

def rank_two_sided(preds: DataFrame) -> DataFrame:
    """Per date, buy rank (highest first) and sell rank (lowest first); ties share."""
    p = preds.where(F.col("pred").isNotNull())
    by_date = Window.partitionBy("date")
    return p.select(
        "date", "target", "pred",
        F.rank().over(by_date.orderBy(F.col("pred").desc())).cast("bigint").alias("rank_buy"),
        F.rank().over(by_date.orderBy(F.col("pred").asc())).cast("bigint").alias("rank_sell"))


def select_extremes(ranked: DataFrame, k: int = TOP_SECTORS) -> DataFrame:
    """Sectors in the top or bottom ``k``, ties included; buy wins if both."""
    buy = F.col("rank_buy") <= k
    return ranked.where(buy | (F.col("rank_sell") <= k)).select(
        "date", "target", "pred",
        F.when(buy, F.lit(BUY)).otherwise(F.lit(SELL)).cast("int").alias("side"),
        F.when(buy, F.col("rank_buy")).otherwise(F.col("rank_sell")).alias("rank"))


def rank_sectors(spark: SparkSession, root: str) -> DataFrame:
    return rank_two_sided(ror1_prediction_rows(spark, root))


def select_extreme_sectors(spark: SparkSession, root: str) -> DataFrame:
    return select_extremes(rank_sectors(spark, root))


def candidates_for(selected: DataFrame, spark: SparkSession, root: str,
                   start: dt.date = market.TURNOVER_START) -> DataFrame:
    """Member stocks of each selected sector: price-capped, with turnover, not restricted.

    A restriction counts while the newest page lists it.
    """
    etfs = read_table(spark, root, "sector_etfs").select(F.col("etf").alias("target"), "sector_id")
    stocks = (read_table(spark, root, "instruments")
              .where((F.col("kind") == "stock") & F.col("sector_id").isNotNull())
              .select("symbol", "sector_id", "ordinal"))
    traded = market.price_cap_turnover(spark, root, start).select("symbol").distinct()
    members = stocks.join(traded, "symbol", "left_semi")
    blocked = restrictions.restricted_on(spark, root, selected.select("date"))
    return (selected.join(etfs, "target")
            .join(members, "sector_id")
            .join(blocked, ["date", "symbol"], "left_anti")
            .select("date", F.col("target").alias("etf"), "side", "symbol", "ordinal"))


def sector_candidates(spark: SparkSession, root: str) -> DataFrame:
    return candidates_for(select_extreme_sectors(spark, root), spark, root)


def latest_spine_date(spine: DataFrame, dates: DataFrame) -> DataFrame:
    """For each distinct ``date``, the greatest spine date on or before it.

    Both sides are bounded by the calendar; one date-ordered pass interleaves them.
    """
    d = dates.select("date").distinct().select("date", F.lit(None).cast("date").alias("s"))
    s = spine.select(F.col("date"), F.col("date").alias("s")).distinct()
    w = Window.orderBy("date", F.col("s").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    both = d.unionByName(s).withColumn("asof", F.last("s", ignorenulls=True).over(w))
    return both.where(F.col("s").isNull()).select("date", "asof")


def top_constituents_of(candidates: DataFrame, liquidity: DataFrame, n: int = TOP_STOCKS,
                        metric: str = "vol_value") -> DataFrame:
    """Top ``n`` candidates per (date, etf) by descending score on both sides.

    A tie shares a slot and only the smallest universe ordinal keeps it; the
    skipped slots stay empty.
    """
    asof = latest_spine_date(liquidity.select("date"), candidates.select("date"))
    scores = liquidity.select(F.col("date").alias("asof"), "symbol", F.col(metric).alias("score"))
    scored = (candidates.join(asof, "date", "left")
              .join(scores, ["asof", "symbol"], "left")
              .where(F.col("score").isNotNull()))
    w = Window.partitionBy("date", "etf").orderBy(F.col("score").desc())
    slotted = scored.withColumn("slot", F.rank().over(w).cast("bigint")).where(F.col("slot") <= n)
    first = Window.partitionBy("date", "etf", "slot").orderBy("ordinal")
    return (slotted.withColumn("_k", F.row_number().over(first)).where(F.col("_k") == 1)
            .select("date", "etf", "side", "slot", "symbol", "score"))


def top_constituents(spark: SparkSession, root: str) -> DataFrame:
    return top_constituents_of(sector_candidates(spark, root), market.liquidity_score(spark, root))


def next_bar_returns(picks: DataFrame, bars: DataFrame, limit: float = RETURN_LIMIT) -> DataFrame:
    """Each pick's next-bar open-to-close return, capped where the extreme breached ``limit``.

    ``picks`` needs ``date``, ``symbol`` and ``side``; its other columns are
    carried through.  Picks and bars are interleaved per symbol from the latest
    date back (a pick sorts before a bar of the same date) and each pick takes
    the last bar seen so far: an as-of lookup in one sort and one running
    value per symbol, with no range join.  Adds ``next_date`` and ``realized``.
    """
    extra = [c for c in picks.columns if c not in ("date", "symbol", "side")]
    bar_type = "struct<date:date,open:double,high:double,low:double,close:double>"
    p = picks.select("date", "symbol", "side", *extra, F.lit(1).alias("_kind"),
                     F.lit(None).cast(bar_type).alias("bar"))
    b = bars.join(picks.select("symbol").distinct(), "symbol", "left_semi").select(
        "date", "symbol", F.lit(None).cast("int").alias("side"),
        *[F.lit(None).cast(picks.schema[c].dataType).alias(c) for c in extra],
        F.lit(0).alias("_kind"), F.struct("date", "open", "high", "low", "close").alias("bar"))
    w = (Window.partitionBy("symbol").orderBy(F.desc("date"), F.desc("_kind"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = p.unionByName(b).withColumn("nb", F.last("bar", ignorenulls=True).over(w))
    o = F.col("nb.open")
    day = safe_ratio(F.col("nb.close") - o, o)
    low = safe_ratio(F.col("nb.low") - o, o)
    high = safe_ratio(F.col("nb.high") - o, o)
    buy = F.when(low < -limit, F.lit(-limit)).when(low.isNotNull(), day)
    sell = F.when(high > limit, F.lit(limit)).when(high.isNotNull(), day)
    return both.where(F.col("_kind") == 1).select(
        *picks.columns, F.col("nb.date").alias("next_date"),
        F.when(F.col("side") == BUY, buy).when(F.col("side") == SELL, sell).alias("realized"))


def realized_returns(spark: SparkSession, root: str, limit: float = RETURN_LIMIT) -> DataFrame:
    """Each saved pick checked against its next bar (uncleaned)."""
    picks = read_table(spark, root, "pick_sheet").select("date", "etf", "slot", "symbol", "side")
    return next_bar_returns(picks, market.latest_fetch_bars(spark, root), limit).select(
        "date", "etf", "slot", "symbol", "side", "next_date", "realized")


def pick_list(selected: DataFrame, top: DataFrame) -> DataFrame:
    """Latest date's picks: date, pred, etf, rank, slot, symbol, side; buys first."""
    latest = selected.agg(F.max("date").alias("date"))
    sel = selected.join(latest, "date").select(
        "date", F.col("target").alias("etf"), "pred", "rank", "side")
    return (top.join(sel, ["date", "etf", "side"])
            .select("date", "pred", "etf", "rank", "slot", "symbol", "side")
            .orderBy(F.col("side").desc(), "rank", "etf", "slot"))


def forecast_pick_list(spark: SparkSession, root: str) -> DataFrame:
    """The saved pick list of the one-feature forecast's latest date."""
    selected = select_extreme_sectors(spark, root)
    top = top_constituents_of(candidates_for(selected, spark, root),
                              market.liquidity_score(spark, root))
    return pick_list(selected, top)


def sector_signals(spark: SparkSession, root: str) -> DataFrame:
    """Sectors to buy and sell from the many-feature models: the extreme ranks per date."""
    return select_extremes(rank_two_sided(sector_predictions(spark, root)))


PICK_COLUMNS = ["date", "pred", "etf", "rank", "slot", "symbol", "side"]


def daily_forecast_picks(spark: SparkSession, root: str, out: str | None = None,
                         start: dt.date = market.TURNOVER_START, metric: str = "vol_value") -> DataFrame:
    """Forecast job with the full feature set: 17 sector models, ranking and picks.

    Writes under ``out`` (or a new folder under the checkpoint root):
    ``predictions`` (this run's sector predictions, overwritten) and
    ``prediction_history`` (appended); ``picks`` (the pick list handed to
    trading, overwritten) and ``pick_history`` (appended with an empty
    realised return ``target1``); ``stop_ledger`` reset to empty with its
    schema, ready for the trade day.  Turnover ranks stocks from ``start``, by its level or by
    another ``metric`` of the liquidity score.  Restrictions are those on the newest page.
    Returns the stored pick list, buys first.
    """
    base = out or work_dir(spark, "daily_forecast")
    overwrite_snapshot(sector_predictions(spark, root).select("date", "target", "pred"),
                       f"{base}/predictions")
    preds = spark.read.parquet(f"{base}/predictions")
    append_history(preds, f"{base}/prediction_history")
    selected = select_extremes(rank_two_sided(preds))
    top = top_constituents_of(candidates_for(selected, spark, root, start),
                              market.liquidity_score(spark, root, start), metric=metric)
    overwrite_snapshot(pick_list(selected, top).coalesce(1), f"{base}/picks")
    picks = spark.read.parquet(f"{base}/picks").select(*PICK_COLUMNS)
    append_history(picks.withColumn("target1", F.lit(None).cast("double")),
                   f"{base}/pick_history")
    overwrite_snapshot(trading.stop_rows(spark, root).limit(0), f"{base}/stop_ledger")
    return picks.orderBy(F.col("side").desc(), "rank", "etf", "slot")
