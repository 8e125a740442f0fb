"""Stored wide indicator files: one CSV per country with tuple headers.

The stored layout has one row per release time and one column per
(indicator, measure) pair, its header written as the text of a pair, for
example ``('CPI (YoY)', 'actual')``.  Headers are parsed as literals;
nothing read from a file is ever run.
"""

from __future__ import annotations

import ast
import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.operators.releases import MEASURES

TS_FORMAT = "yyyy-MM-dd HH:mm:ss"


def tuple_header(indicator: str, measure: str) -> str:
    return repr((indicator, measure))


def parse_header(name: str) -> tuple[str, str] | None:
    """The (indicator, measure) pair that a header spells out; ``None`` for any other header."""
    try:
        pair = ast.literal_eval(name)
    except (ValueError, SyntaxError):
        return None
    is_pair = isinstance(pair, tuple) and len(pair) == 2 and isinstance(pair[0], str) and pair[1] in MEASURES
    return pair if is_pair else None


def stored_indicators(files: DataFrame) -> DataFrame:
    """Long rows (country, indicator, ts, actual, forecast, previous) of files (path, text) named ``economic/COUNTRY.csv``.

    Each file names its own columns.  Cells stay text; an empty one is null, and a time without any
    cell of an indicator gives no row.
    """
    def cells(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for country, text in zip(part["country"], part["text"]):
                head, *lines = csv.reader(io.StringIO(text)) if text else [[]]
                pairs = [parse_header(name) for name in head]
                yield pd.DataFrame([(country, pair[0], pair[1], line[0], cell) for line in lines for pair, cell in zip(pairs, line) if pair and cell],
                                   columns=["country", "indicator", "measure", "ts", "value"], dtype=object)

    named = files.select(F.regexp_extract("path", r"^economic/(.+)\.csv$", 1).alias("country"), "text").where("country <> ''")
    long = named.mapInPandas(cells, "country string, indicator string, measure string, ts string, value string")
    return long.groupBy("country", "indicator", F.col("ts").try_cast("timestamp_ntz").alias("ts")).agg(
        *(F.max(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in MEASURES))


def write_indicator_tables(matrix: DataFrame, folder: str) -> None:
    """Write a matrix of ``<indicator>|<measure>`` columns as per-country CSVs.

    Rows are clustered by country before the write, so each country folder
    receives a single file.
    """
    renamed = {c: tuple_header(*c.split("|", 1)) for c in matrix.columns if "|" in c}
    out = (matrix.withColumnsRenamed(renamed)
           .withColumn("ts", F.date_format("ts", TS_FORMAT))
           .repartition("country"))
    (out.write.mode("overwrite").partitionBy("country")
     .option("header", True).option("escape", '"').csv(folder))


def read_indicator_table(spark: SparkSession, folder: str) -> DataFrame:
    """Long rows (country, indicator, ts, actual, forecast, previous) from stored files.

    Countries have columns of their own, so each file's cells are named by its own header row,
    which starts with ``ts``.  A pair null in all three measures for a time is not a release and
    is skipped.  Headers that are neither keys nor pairs are ignored.
    """
    path = F.col("_metadata.file_path").alias("path")
    headers = spark.read.text(folder).where(F.col("value").startswith("ts,")).select(path, F.col("value").alias("header"))
    layouts = {row.header: [parse_header(name) for name in next(csv.reader([row.header]))]
               for row in headers.select("header").distinct().collect()}  # one per set of columns
    named = spark.createDataFrame(
        [(header, i, *pair) for header, pairs in layouts.items() for i, pair in enumerate(pairs) if pair],
        "header string, place int, indicator string, measure string")
    width = max(map(len, layouts.values()), default=1)
    raw = spark.read.schema(", ".join(f"c{i} string" for i in range(width))).option("escape", '"').csv(folder)
    cells = raw.where("c0 <> 'ts'").select(
        path, F.col("country").cast("string").alias("country"), F.to_timestamp("c0", TS_FORMAT).alias("ts"),
        F.posexplode(F.array(*[f"c{i}" for i in range(width)])).alias("place", "value")).where("value is not null")
    return (cells.join(headers, "path").join(named, ["header", "place"])
            .groupBy("country", "indicator", "ts").pivot("measure", MEASURES).agg(F.first("value")))
