"""Economic-release operators: typing, watchlist matching, dedup and merge.

Releases arrive as scrape batches of string rows.  Everything here is a
``DataFrame -> DataFrame`` function keyed by ``(country, indicator, ts)``
once matched, so every aggregate shuffles on that key (or on the batch id)
and spreads across the cluster however many countries or batches there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ["actual", "forecast", "previous"]
KEY = ["country", "indicator", "ts"]

# A clock time is exactly two digits, a colon and two digits; anything else
# (Tentative, All Day, empty) is read as midnight of the release date.
CLOCK = r"^\d{2}:\d{2}$"


def clean_releases(raw: DataFrame) -> DataFrame:
    """Releases with an actual value, dated by their day-first date and time.

    A scrape batch whose first row (lowest ``seq``) has a null ``id`` is an
    empty scrape and is dropped whole.  Values stay strings.
    Columns: seq, batch_id, id, country, event, ts, actual, forecast, previous.
    """
    empty = (raw.groupBy("batch_id")
             .agg(F.min_by("id", "seq").alias("_first_id"))
             .where(F.col("_first_id").isNull()).select("batch_id"))
    kept = raw.join(empty, "batch_id", "left_anti")
    day = F.try_to_timestamp(F.col("date"), F.lit("dd/MM/yyyy"))
    at_clock = F.try_to_timestamp(F.concat_ws(" ", "date", "time"), F.lit("dd/MM/yyyy HH:mm"))
    ts = F.when(F.col("time").rlike(CLOCK), F.coalesce(at_clock, day)).otherwise(day)
    return (kept.where(F.col("actual").isNotNull() & (F.col("actual") != ""))
            .withColumn("ts", ts)
            .where(F.col("ts").isNotNull())
            .select("seq", "batch_id", "id", "country", "event", "ts", *MEASURES))


def match_watchlist(releases: DataFrame, watchlist: DataFrame, prefix_lengths: list[int]) -> DataFrame:
    """Each release joined to every watchlist entry whose prefix begins its event.

    The theta join ``event LIKE prefix || '%'`` is turned into an equi-join:
    each release emits its event's prefix at every length a watchlist prefix
    has (``prefix_lengths``, at most the longest prefix), and that string is
    joined to the watchlist on equality.  The join shuffles on the prefix
    string, so neither side has to fit in memory; a small watchlist is
    broadcast by adaptive execution.  The release's own country is not
    compared.  Columns: seq, ordinal, batch_id, country, indicator, ts,
    actual, forecast, previous.
    """
    lengths = F.array(*[F.lit(n) for n in sorted(set(prefix_lengths))])
    candidates = (releases
                  .select("*", F.explode(lengths).alias("_len"))
                  .where(F.length("event") >= F.col("_len"))
                  .withColumn("_prefix", F.expr("substring(event, 1, _len)")))
    entries = watchlist.select(
        F.col("prefix").alias("_prefix"), F.col("country").alias("_wl_country"), "ordinal").distinct()
    return candidates.join(entries, "_prefix").select(
        "seq", "ordinal", "batch_id", F.col("_wl_country").alias("country"),
        F.col("_prefix").alias("indicator"), "ts", *MEASURES)


def latest_release(matched: DataFrame) -> DataFrame:
    """The last arrived (greatest ``seq``) release per country, indicator and time.

    ``max_by`` aggregates partially before the shuffle.
    """
    latest = matched.groupBy(*KEY).agg(
        F.max_by(F.struct("seq", *MEASURES), "seq").alias("v"))
    return latest.select(*KEY, "v.seq", *[f"v.{m}" for m in MEASURES])


def merge_history(matched: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Stored-wins merge of scrape batches into indicator history.

    Batches apply in ascending ``batch_id``; inside a batch only the greatest
    ``seq`` per key counts.  Each measure takes its value from the earliest
    batch whose counted row has it non-null (an empty string is a value), so
    a later revision never replaces a stored value and nothing is deleted.
    ``stored`` rows, if given, precede every batch.  The result is a pure
    function of the batches, so applying them again changes nothing.
    Columns: country, indicator, ts, actual, forecast, previous.
    """
    counted = (matched.groupBy(*KEY, "batch_id")
               .agg(F.max_by(F.struct(*MEASURES), "seq").alias("v"))
               .select(*KEY, F.struct(F.lit(1).alias("landed"), "batch_id").alias("_order"),
                       *[F.col(f"v.{m}").alias(m) for m in MEASURES]))
    if stored is not None:
        first = F.struct(F.lit(0).alias("landed"), F.lit(None).cast(matched.schema["batch_id"].dataType).alias("batch_id"))
        counted = stored.select(*KEY, first.alias("_order"), *MEASURES).unionByName(counted)
    return counted.groupBy(*KEY).agg(*[
        F.min_by(m, F.when(F.col(m).isNotNull(), F.col("_order"))).alias(m) for m in MEASURES])


def indicator_matrix(latest: DataFrame, indicators: list[str]) -> DataFrame:
    """One row per (country, ts) with ``<indicator>|<measure>`` columns.

    ``indicators`` fixes the pivot columns, so no extra pass over the data is
    needed to discover them; an indicator a country never released is null.
    """
    pivoted = (latest.groupBy("country", "ts")
               .pivot("indicator", indicators)
               .agg(*[F.first(m, ignorenulls=False).alias(m) for m in MEASURES]))
    renamed = {}
    for ind in indicators:
        for m in MEASURES:
            renamed[f"{ind}_{m}"] = f"{ind}|{m}"
    return pivoted.withColumnsRenamed(renamed)
