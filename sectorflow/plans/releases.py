"""Economic-release jobs over a workload folder.

Scrape batches of releases are typed, matched to the watchlist, de-duplicated
and merged into per-country indicator history, which is stored as a table
partitioned by country and, on request, as wide per-country CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.operators import releases as rel
from sectorflow.session import work_dir
from sectorflow.sources import indicators
from sectorflow.sources.tables import read_table


def _watchlist(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watchlist")


def _prefix_lengths(watchlist: DataFrame) -> list[int]:
    """Distinct prefix lengths: at most one value per character of the longest prefix."""
    return [r[0] for r in watchlist.select(F.length("prefix").alias("n")).distinct().collect()]


def _indicators(watchlist: DataFrame) -> list[str]:
    """Watchlist prefixes in watchlist order; the table is a fixed-size dimension."""
    rows = watchlist.groupBy("prefix").agg(F.min("ordinal").alias("o")).orderBy("o").collect()
    return [r["prefix"] for r in rows]


def clean_releases(spark: SparkSession, root: str) -> DataFrame:
    """Typed releases with an actual value, dated by day-first date and clock time."""
    return rel.clean_releases(read_table(spark, root, "releases"))


def match_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned releases attached to every watchlist entry that prefixes the event."""
    wl = _watchlist(spark, root)
    return rel.match_watchlist(clean_releases(spark, root), wl, _prefix_lengths(wl))


def latest_release(spark: SparkSession, root: str) -> DataFrame:
    """The last arrived release per watchlist country, indicator and time."""
    return rel.latest_release(match_watchlist(spark, root))


def indicator_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Country x release time rows with actual, forecast, previous per indicator."""
    return rel.indicator_matrix(latest_release(spark, root), _indicators(_watchlist(spark, root)))


def refresh_release_history(spark: SparkSession, matched: DataFrame, store: str,
                            staging: str) -> DataFrame:
    """Fold ``matched`` batches into the country-partitioned history at ``store``.

    The merged rows of the countries in the batch are written to ``staging``
    first, because Spark cannot overwrite the table it is reading; the
    staged partitions then replace only those countries in ``store``, so a
    country with no matches keeps its stored table.  Returns the store.
    """
    stored = None
    touched = matched.select("country").distinct()
    if _exists(spark, store):
        stored = spark.read.parquet(store).join(touched, "country", "left_semi")
    merged = rel.merge_history(matched, stored)
    merged.write.mode("overwrite").parquet(staging)
    (spark.read.parquet(staging).repartition("country")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("country").parquet(store))
    return read_history(spark, store)


def read_history(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(store).select(*rel.KEY, *rel.MEASURES)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def release_history(spark: SparkSession, root: str) -> DataFrame:
    """Release refresh: every scrape batch merged, stored values never overwritten.

    Starts from an empty store under the shared work folder and writes one
    history partition per country.
    """
    base = work_dir(spark, "release_history")
    return refresh_release_history(spark, match_watchlist(spark, root),
                                   f"{base}/store", f"{base}/staging")


def read_indicator_table(spark: SparkSession, root: str) -> DataFrame:
    """Store the indicator matrix as wide per-country CSVs, then decode them back to long rows."""
    folder = f"{work_dir(spark, 'indicator_tables')}/tables"
    indicators.write_indicator_tables(indicator_matrix(spark, root), folder)
    return indicators.read_indicator_table(spark, folder)


INDICATOR_SCHEMA = "country string, indicator string, ts timestamp_ntz, actual string, forecast string, previous string"


def indicator_store_import(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bring the existing per-country indicator files into one long history, stored by country.

    The history is written under ``out`` (or a new folder under the checkpoint root), where countries
    without a file keep theirs.
    """
    path = out or work_dir(spark, "indicator_store")
    (indicators.stored_indicators(read_table(spark, root, "store_files")).hint("rebalance", "country").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("country").parquet(path))
    return spark.read.schema(INDICATOR_SCHEMA).parquet(path)
