"""Typed broker read-backs: open-lot snapshots and order acknowledgements.

Sheet rows that are only placeholders (an empty, dash or header cell where a
code or order id belongs) are dropped by testing the key text, not by
position, so the readers work the same in batch and in a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorflow.functions.exprs import digits_only


def positions(snapshots: DataFrame) -> DataFrame:
    """Open-lot rows whose trimmed code is all digits; ``symbol`` is that text."""
    code = F.trim(F.col("code"))
    return snapshots.where(digits_only(code)).select(
        "date", "snapshot_ts", "lot_seq", code.alias("symbol"),
        code.cast("bigint").alias("code"), "direction", "quantity", "entry_price", "venue",
        "market_price", "change_pct")


def acks(raw: DataFrame) -> DataFrame:
    """Acknowledgements with an all-digit order id and a status; status kept exactly."""
    number = F.when(digits_only("order_number"), F.col("order_number").cast("bigint"))
    return raw.where(digits_only("order_id") & F.col("status").isNotNull()).select(
        "date", "seq", F.col("order_id").cast("bigint").alias("order_id"),
        number.alias("order_number"), "status")
