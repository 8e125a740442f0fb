"""Do economic surprises move the sectors?  Sector returns after releases above and below forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from sectorflow.functions.exprs import safe_ratio
from sectorflow.plans import features, market, releases

NUMBER = r"^([+-]?(?:\d{1,3}(?:,\d{3})+|\d+)(?:\.\d+)?)([KMB%]?)$"
OPENING_HOUR = 9


def number(text: str) -> Column:
    """The exact value of texts such as ``-1,234.5K``, null for any other text."""
    digits = F.regexp_replace(F.regexp_extract(text, NUMBER, 1), ",", "")
    unit = F.regexp_extract(text, NUMBER, 2)
    power = F.when(unit == "K", F.lit("E3")).when(unit == "M", F.lit("E6")).when(unit == "B", F.lit("E9")).otherwise(F.lit(""))
    return F.concat(digits, power).try_cast("decimal(38,12)")


def session_returns(bars: DataFrame, first_day: Column) -> DataFrame:
    """(etf, day, day_return): for every calendar day from ``first_day``, the return of the first bar on or after it.

    Each bar answers for the days since the one before it, so a lookup by day needs no range join.
    """
    before = F.lag("date").over(Window.partitionBy("symbol").orderBy("date"))
    since = F.coalesce(F.date_add(before, 1), F.least(first_day, F.col("date")))
    return (bars.select("symbol", "date", "open", "close", since.alias("since"))
            .select(F.col("symbol").alias("etf"), F.explode(F.sequence("since", "date")).alias("day"),
                    safe_ratio(F.col("close") - F.col("open"), "open").alias("day_return")))


def surprises(latest: DataFrame) -> DataFrame:
    """(country, indicator, day, above) of releases that differ from their forecast.

    ``day`` is the first on which a session opens at or after the release.
    """
    opening = F.date_trunc("day", "ts") + F.make_interval(hours=F.lit(OPENING_HOUR))
    day = F.when(F.col("ts") <= opening, F.to_date("ts")).otherwise(F.date_add(F.to_date("ts"), 1))
    known = latest.select("country", "indicator", day.alias("day"), number("actual").alias("actual"), number("forecast").alias("forecast"))
    return known.where("actual <> forecast").select("country", "indicator", "day", (F.col("actual") > F.col("forecast")).alias("above"))


def reactions(surprised: DataFrame, returns: DataFrame) -> DataFrame:
    """Returns after releases above and below forecast, and how clearly they differ (Welch's t).

    ``t_value`` is null with fewer than two returns on a side, or if none of them varies.
    """
    above, below = F.when(F.col("above"), F.col("day_return")), F.when(~F.col("above"), F.col("day_return"))
    sides = (surprised.join(returns.where("day_return is not null"), "day").groupBy("etf", "country", "indicator").agg(
        F.count(above).alias("n_above"), F.count(below).alias("n_below"), F.avg(above).alias("mean_above"), F.avg(below).alias("mean_below"),
        F.var_samp(above).alias("var_above"), F.var_samp(below).alias("var_below")))
    error = F.sqrt(F.col("var_above") / F.col("n_above") + F.try_divide("var_below", "n_below"))
    enough = (F.col("n_above") >= 2) & (F.col("n_below") >= 2)
    return sides.select("etf", "country", "indicator", "n_above", "n_below", "mean_above", "mean_below",
                        F.when(enough, F.try_divide(F.col("mean_above") - F.col("mean_below"), error)).alias("t_value"))


def release_reaction(spark: SparkSession, root: str) -> DataFrame:
    """Each sector ETF's next session after releases above forecast, compared with those below."""
    surprised = surprises(releases.latest_release(spark, root))
    first_day = surprised.agg(F.min("day")).first()[0]
    etfs = features.sector_etfs(spark, root).select(F.col("etf").alias("symbol"))
    return reactions(surprised, session_returns(market.clean_bars_of(spark, root, etfs), F.lit(first_day).cast("date")))
