"""Per-symbol time-series operators: cleaning, returns, moving statistics.

Every window is partitioned by symbol and ordered by date.  Frames count rows,
not calendar days.  After ``latest_fetch_bars`` a symbol has at most one row
per date, so a partition is bounded by the length of the calendar no matter
how much data the cluster holds; the number of partitions grows with the
universe.  Chained windows over the same spec share one exchange and one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorflow.functions.exprs import (
    INF, forward_fill, ratio_change, round4, safe_ratio)
from sectorflow.sources.tables import PRICES

SPIKE_LIMIT = 0.2


def by_symbol(key: str = "symbol", order: str = "date"):
    return Window.partitionBy(key).orderBy(order)


def clean_bars(bars: DataFrame, spike_limit: float = SPIKE_LIMIT,
               key: str = "symbol") -> DataFrame:
    """Clean each symbol's daily bars.

    In order: drop rows with every price and the volume null; null each price
    whose forward-filled value moved more than ``spike_limit`` from the previous
    row's forward-filled value (a move off zero counts); give a price <= 0 the
    previous row's value from that step, in one pass; forward-fill prices; turn
    negative or null volume into 0; drop rows where a present price is null.
    A price column null in every row of a symbol is absent and left alone.
    """
    w = by_symbol(key)
    whole = Window.partitionBy(key)
    any_value = F.greatest(*[F.col(c).isNotNull() for c in PRICES + ["volume"]])
    df = bars.where(any_value).select(
        key, "date", *PRICES, "volume",
        *[(F.count(c).over(whole) > 0).alias(f"_present_{c}") for c in PRICES])
    present = [f"_present_{c}" for c in PRICES]

    # Step 2: spike mask against the previous forward-filled value.
    df = df.select("*", *[forward_fill(c, w).alias(f"_f_{c}") for c in PRICES])
    df = df.select("*", *[F.lag(f"_f_{c}").over(w).alias(f"_pf_{c}") for c in PRICES])
    masked = []
    for c in PRICES:
        f, pf = F.col(f"_f_{c}"), F.col(f"_pf_{c}")
        spike = (F.col(c).isNotNull() & pf.isNotNull()
                 & (((pf == 0) & (f != 0))
                    | ((pf != 0) & (F.abs(f / F.when(pf != 0, pf) - 1) > spike_limit))))
        masked.append(F.when(spike, F.lit(None).cast("double")).otherwise(F.col(c)).alias(f"_m_{c}"))
    df = df.select(key, "date", "volume", *present, *masked)

    # Step 3: a non-positive price takes the previous row's masked value, once.
    df = df.select(key, "date", "volume", *present, *[
        F.when(F.col(f"_m_{c}") <= 0, F.lag(f"_m_{c}").over(w))
         .otherwise(F.col(f"_m_{c}")).alias(f"_r_{c}") for c in PRICES])

    # Steps 4 and 5: forward fill prices, zero bad volume.
    df = df.select(
        key, "date", *present,
        *[forward_fill(f"_r_{c}", w).alias(c) for c in PRICES],
        F.when(F.col("volume").isNull() | (F.col("volume") < 0), F.lit(0).cast("bigint"))
         .otherwise(F.col("volume")).alias("volume"))

    # Step 6: drop rows where a present price is still missing.
    complete = F.lit(True)
    for c in PRICES:
        complete = complete & (~F.col(f"_present_{c}") | F.col(c).isNotNull())
    return df.where(complete).select(key, "date", *PRICES, "volume")


def pct_change(df: DataFrame, value: str = "close", out: str = "ror_1",
               key: str = "symbol") -> DataFrame:
    """One-row return ``f / previous f - 1`` where f is ``value`` forward-filled.

    A gap therefore gives 0.  The first row is null; a previous value of 0 gives
    a signed infinity, and 0 over 0 null.
    """
    w = by_symbol(key)
    f = forward_fill(value, w)
    return (df.withColumn("_f", f)
              .withColumn(out, ratio_change(F.col("_f"), F.lag("_f").over(w)))
              .drop("_f"))


def sma_deviation(df: DataFrame, value: str = "close", n: int = 20,
                  out: str = "diffma_20", key: str = "symbol") -> DataFrame:
    """``(x - sma) / sma`` rounded to 4 decimals, sma over the last ``n`` rows.

    The average is defined only when all ``n`` values in the frame are present.
    """
    frame = by_symbol(key).rowsBetween(1 - n, 0)
    sma = F.when(F.count(value).over(frame) == n, F.avg(value).over(frame))
    return (df.withColumn("_sma", sma)
              .withColumn(out, round4(safe_ratio(F.col(value) - F.col("_sma"), F.col("_sma"))))
              .drop("_sma"))


def rolling_std(df: DataFrame, value: str, n: int = 20, out: str = "vol_20",
                key: str = "symbol") -> DataFrame:
    """Sample standard deviation of the last ``n`` rows, rounded to 4 decimals.

    Defined only when all ``n`` values are present and finite.
    """
    frame = by_symbol(key).rowsBetween(1 - n, 0)
    finite = F.when(F.abs(F.col(value)) < F.lit(INF), F.col(value))
    std = F.when(F.count(finite).over(frame) == n, F.stddev_samp(finite).over(frame))
    return df.withColumn(out, round4(std))


def intraday_returns(bars: DataFrame) -> DataFrame:
    """Open-to-close, open-to-low and open-to-high returns of each bar."""
    o = F.col("open")
    return bars.select(
        "symbol", "date",
        safe_ratio(F.col("close") - o, o).alias("day_r"),
        safe_ratio(F.col("low") - o, o).alias("low_r"),
        safe_ratio(F.col("high") - o, o).alias("high_r"))


def next_bar_label(bars: DataFrame, key: str = "symbol") -> DataFrame:
    """``target1``: the next row's open-to-close return (not market-adjusted)."""
    w = by_symbol(key)
    day_r = safe_ratio(F.col("close") - F.col("open"), F.col("open"))
    return bars.withColumn("target1", F.lead(day_r).over(w))


def calendar_features(df: DataFrame) -> DataFrame:
    """Weekday (Monday = 0) and ISO-8601 week number of ``date``."""
    return (df.withColumn("weekday", F.weekday("date").cast("int"))
              .withColumn("week_of_year", F.weekofyear("date").cast("int")))


def realign_to_next_row(bars: DataFrame, cols: list[str], key: str = "symbol") -> DataFrame:
    """Give each date the next row's values and drop the last row.

    Used for night-session futures, whose bar belongs to the prior trading day.
    """
    w = by_symbol(key)
    nxt = F.lead(F.struct(*cols)).over(w)
    return (bars.select(key, "date", nxt.alias("_n"))
                .where(F.col("_n").isNotNull())
                .select(key, "date", *[F.col(f"_n.{c}").alias(c) for c in cols]))
