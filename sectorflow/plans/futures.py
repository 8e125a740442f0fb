"""Night-session futures: bars of the landed workbooks, folded into one series per product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.operators import ingest, series
from sectorflow.session import work_dir
from sectorflow.sources.tables import BAR_VALUES, read_table
from sectorflow.sources.workbooks import read_workbooks

VALUES = ["open", "high", "low", "close", "volume"]
SCHEMA = "product string, date date, open double, high double, low double, close double, volume bigint"


def ingest_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """The night-session bars of every landed workbook, as its sheet dates them."""
    return read_workbooks(read_table(spark, root, "workbooks")).where("error is null").drop("error")


def extend_series(bars: DataFrame) -> DataFrame:
    """One series per product from night bars (file_name, landed_at, date and values).

    Each date takes the next row's values of its file, as a night session belongs to the trading day
    before it.  A file counts only if it then ends later than all files before it; it adds dates and
    fills values that are still missing.  The product is the file name up to its last underscore.
    """
    moved = series.realign_to_next_row(bars, VALUES, key="file_name")
    landed = bars.groupBy("file_name").agg(F.min("landed_at").alias("b_ts"))
    rows = moved.join(landed, "file_name").select(
        F.regexp_extract("file_name", r"^(.*)_[^_]*$", 1).alias("series"), F.col("file_name").alias("batch_id"), "b_ts",
        F.col("file_name").alias("b_id"), "date", *[F.col(c) if c in VALUES else F.lit(None).cast("double").alias(c) for c in BAR_VALUES])
    return ingest.fold_newer(rows).select(F.col("series").alias("product"), "date", *VALUES)


def night_futures_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Refresh job: the night series of every product from the landed workbooks.

    Writes under ``out`` (or a new folder under the checkpoint root): ``store``, partitioned by product,
    and ``unreadable``, the files that could not be read, with the reason.
    """
    base = out or work_dir(spark, "night_futures")
    files = read_table(spark, root, "workbooks")
    read_workbooks(files).write.parquet(f"{base}/bars")
    bars = spark.read.parquet(f"{base}/bars")
    bars.where("error is not null").select("file_name", "error").write.parquet(f"{base}/unreadable")
    landed = bars.where("error is null").join(files.select("file_name", "landed_at"), "file_name")
    (extend_series(landed).hint("rebalance", "product").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("product").parquet(f"{base}/store"))
    return spark.read.schema(SCHEMA).parquet(f"{base}/store").select("product", "date", *VALUES)
