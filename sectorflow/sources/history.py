"""The stored bar history: a Parquet table partitioned by symbol, and legacy CSVs.

Plain Parquet has no atomic replace, so every refresh writes its merged rows
to a staging folder first and then replaces only the partitions of the
symbols it touched (dynamic partition overwrite); untouched symbols keep
their files and new symbols get new partitions.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.sources.tables import BAR_VALUES

HISTORY_COLUMNS = ["symbol", "ticker", "date", *BAR_VALUES]
# Symbols are folder names; without a type, all-digit ones would be read as numbers.
STORE_SCHEMA = ("symbol string, ticker string, date date, open double, high double, low double, "
                "close double, adj_close double, volume bigint")

# Header of a legacy per-symbol bar file, in column order.
CSV_HEADER = ["Date", "Open", "High", "Low", "Close", "Adj Close", "Volume"]
CSV_SCHEMA = ("Date date, Open double, High double, Low double, Close double, "
              "`Adj Close` double, Volume bigint")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


@contextmanager
def packed_listing(spark: SparkSession) -> Iterator[None]:
    """List many folders in a few tasks per core, where Spark would start a task for each of them."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def read_store(spark: SparkSession, store: str) -> DataFrame | None:
    if not path_exists(spark, store):
        return None
    with packed_listing(spark):
        return spark.read.schema(STORE_SCHEMA).parquet(store)


def replace_partitions(spark: SparkSession, staging: str, store: str) -> None:
    """Put the rows at ``staging``, the complete history of some symbols, into ``store``.

    Doing it again gives the same store.
    """
    (spark.read.schema(STORE_SCHEMA).parquet(staging).repartition("symbol")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("symbol").parquet(store))


def write_symbol_csvs(history: DataFrame, folder: str) -> None:
    """One CSV per symbol, ``<folder>/<symbol>.csv``, with the legacy header; dates as yyyy-MM-dd, null as empty.

    ``folder`` must be new.  Rows are clustered by symbol and sorted by date inside each task, so each
    symbol gets exactly one file in date order.  Characters that cannot stand in a file name are
    written as in a URL.  On a mounted file system the tasks name the files themselves; elsewhere only
    Spark's writer reaches them, and the names follow one by one.
    """
    spark = history.sparkSession
    if path_exists(spark, folder):
        raise FileExistsError(folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    out = history.select("symbol", *[F.col(c).alias(name) for c, name in zip(["date", *BAR_VALUES], CSV_HEADER)])
    out = out.repartition("symbol").sortWithinPartitions("symbol", "Date")
    if fs.getUri().getScheme() != "file":
        _write_and_rename(out, folder)
        return
    line = F.concat_ws(",", *[F.coalesce(F.col(f"`{name}`").cast("string"), F.lit("")) for name in CSV_HEADER])
    write = _file_writer(fs.makeQualified(path).toUri().getPath())
    out.select("symbol", line.alias("line")).mapInArrow(write, "symbol string").write.format("noop").mode("overwrite").save()


def _file_writer(folder: str):
    """A task that writes its (symbol, line) rows, which are sorted by symbol, to one file per symbol.

    A file gets its name once it is complete, so a second attempt of the task only replaces it by its like.
    """
    def name(symbol: str) -> str:  # escapes the signs that Spark escapes in folder names
        return re.sub(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda sign: f"%{ord(sign[0]):02X}", symbol)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = f"{folder}/.{uuid.uuid4().hex}"
        rows = (row for batch in batches for row in zip(batch["symbol"].to_pylist(), batch["line"].to_pylist()))
        for symbol, group in groupby(rows, itemgetter(0)):
            with open(part, "w", encoding="utf-8", newline="") as file:
                file.write(",".join(CSV_HEADER) + "\n")
                file.writelines(f"{line}\n" for _, line in group)
            os.replace(part, f"{folder}/{name(symbol)}.csv")
        yield pa.RecordBatch.from_pydict({"symbol": pa.array([], pa.string())})

    return write


def _write_and_rename(rows: DataFrame, folder: str) -> None:
    """The same files by Spark's writer, which picks their names itself."""
    spark = rows.sparkSession
    staging = f"{folder}/_by_symbol"
    (rows.write.mode("overwrite").partitionBy("symbol")
     .option("header", True).option("dateFormat", "yyyy-MM-dd").option("nullValue", "")
     .csv(staging))
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for file in fs.globStatus(path(f"{staging}/symbol=*/part-*")) or []:
        name = file.getPath().getParent().getName().removeprefix("symbol=")
        if not fs.rename(file.getPath(), path(path(folder), f"{name}.csv")):
            raise OSError(f"cannot name the bar file of {name}")
    fs.delete(path(staging), True)


def read_symbol_csvs(spark: SparkSession, folder: str) -> DataFrame:
    """Bars read back from per-symbol CSVs; the symbol comes from the file name."""

    def decoded(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))  # a plus sign is no blank here

    # Spark reports file names in URL form, and the names themselves hold signs in that form.
    symbol = decoded(decoded(F.regexp_extract("_metadata.file_name", r"(.*)\.csv$", 1)))
    raw = (spark.read.schema(CSV_SCHEMA).option("header", True)
           .option("dateFormat", "yyyy-MM-dd").option("nullValue", "")
           .option("enforceSchema", False).csv(folder))
    return raw.select(
        symbol.alias("symbol"), F.col("Date").alias("date"), F.col("Open").alias("open"),
        F.col("High").alias("high"), F.col("Low").alias("low"), F.col("Close").alias("close"),
        F.col("`Adj Close`").alias("adj_close"), F.col("Volume").alias("volume"))


# Header layouts of legacy bar files: equity bars carry an adjusted close,
# yield and rate files do not.
LEGACY_WITH_ADJ = "Date,Open,High,Low,Close,Adj Close,Volume"
LEGACY_WITHOUT_ADJ = "Date,Open,High,Low,Close,Volume"


def read_legacy_bar_files(spark: SparkSession, folder: str, intervals: tuple[str, ...] = ("1d",)
                          ) -> DataFrame:
    """Bars from the legacy layout ``<folder>/<interval>/<symbol>.csv``.

    Symbol and interval come from the file path.  CSV columns bind by
    position and the files come in two header layouts, so every file is read
    once as seven text columns; each file's header row (one row per file)
    tells which layout its data rows follow, and the values are typed from
    the right positions.  A file with any other header fails the job rather
    than being read wrongly.  Columns: symbol, interval, date and the six
    values (``adj_close`` null where the layout has none).
    """
    glob = f"{folder.rstrip('/')}/{{{','.join(intervals)}}}/*.csv"
    text = ", ".join(f"c{i} string" for i in range(7))
    raw = (spark.read.schema(text).option("header", False).option("nullValue", "").csv(glob)
           .withColumn("path", F.col("_metadata.file_path")))
    is_header = F.col("c0") == "Date"
    header = F.concat_ws(",", *[F.col(f"c{i}") for i in range(7)])
    layouts = raw.where(is_header).select("path", header.alias("layout"))
    rows = raw.where(~is_header).join(layouts, "path", "left")
    with_adj = F.col("layout") == LEGACY_WITH_ADJ
    known = with_adj | (F.col("layout") == LEGACY_WITHOUT_ADJ)
    checked = F.when(known, F.col("c0")).otherwise(
        F.raise_error(F.concat(F.lit("unknown bar file layout: "), F.col("path"))))

    def num(c):
        return F.col(c).try_cast("double")

    def count(c):
        # Files written with a gap in the column hold counts as "1200.0".
        v = num(c)
        return F.when(v == F.floor(v), v.cast("bigint"))

    return rows.select(
        F.regexp_extract("path", r"([^/]+)\.csv$", 1).alias("symbol"),
        F.regexp_extract("path", r"([^/]+)/[^/]+\.csv$", 1).alias("interval"),
        F.try_to_date(checked, "yyyy-MM-dd").alias("date"),
        num("c1").alias("open"), num("c2").alias("high"), num("c3").alias("low"),
        num("c4").alias("close"),
        F.when(with_adj, num("c5")).alias("adj_close"),
        F.when(with_adj, count("c6")).otherwise(count("c5")).alias("volume"))
