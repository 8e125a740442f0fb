"""Loading the landed Parquet tables of a workload folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Value columns of a daily bar, in the vendor's order.
BAR_VALUES = ["open", "high", "low", "close", "adj_close", "volume"]
PRICES = ["open", "high", "low", "close", "adj_close"]

TABLES = (
    "bar_feed", "instruments", "sector_etfs", "trading_calendar", "watchlist",
    "releases", "restriction_pages", "pick_sheet", "eligibility",
    "position_snapshots", "order_acks",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` (``<root>/<name>.parquet``).

    Column pruning and filters later applied to the result reach the Parquet
    scan, so callers select only what they need.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor for the tables of one workload folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
