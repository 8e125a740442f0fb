"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation.  ANSI mode is assumed to be on: every division is guarded so
that a zero denominator yields the value pandas would give instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

INF = float("inf")

# Broker codes for the venue a lot is held on; other venues pass through unchanged.
VENUE_CODES = {"東証": "1", "JNX": "4", "Chi-X": "6"}

# Position directions as the broker reports them.
LONG = "買建"
SHORT = "売建"

# Acknowledgement status that means an order was accepted, compared exactly.
ACCEPTED = "発注済み"

# Side codes used by picks and orders.
BUY = 3
SELL = 1


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round4(c: str | Column) -> Column:
    """Round to 4 decimals half to even on the scaled value, as NumPy does."""
    return F.rint(col(c) * F.lit(10000.0)) / F.lit(10000.0)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den``, null when either side is null or the denominator is 0."""
    n, d = col(num), col(den)
    return F.when(d.isNull() | n.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(n / d)


def ratio_change(cur: str | Column, prev: str | Column) -> Column:
    """``cur / prev - 1`` with pandas semantics for a zero denominator.

    A non-zero value over 0 is a signed infinity; 0 over 0 is null (pandas NaN).
    """
    c, p = col(cur), col(prev)
    return (F.when(c.isNull() | p.isNull(), F.lit(None).cast("double"))
            .when(p == 0, F.when(c > 0, F.lit(INF)).when(c < 0, F.lit(-INF)))
            .otherwise(c / p - F.lit(1.0)))


def finite_or_null(c: str | Column) -> Column:
    """Null for infinities and NaN, the value otherwise."""
    x = col(c)
    return F.when(F.abs(x) < F.lit(INF), x)


def is_finite(c: str | Column) -> Column:
    return F.coalesce(F.abs(col(c)) < F.lit(INF), F.lit(False))


def forward_fill(c: str | Column, w: WindowSpec) -> Column:
    """Carry the last non-null value forward without limit along ``w``."""
    return F.last(col(c), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def numbered(rows: DataFrame, bucket: Column, *order: str, name: str) -> DataFrame:
    """``rows`` numbered from 0 in the given order, without one task seeing all of them.

    ``bucket`` must rise with the order.  Rows are numbered within their bucket, after the rows of
    all earlier buckets, which are counted first: one row per bucket.
    """
    rows = rows.withColumn("_bucket", bucket)
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("_bucket").agg(F.count("*").alias("_n")).select(
        "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return (rows.join(F.broadcast(before), "_bucket")
            .withColumn(name, F.col("_before") + within - 1).drop("_bucket", "_before"))


def snap_to_tick(c: str | Column) -> Column:
    """Exchange tick grid used for stop and close prices.

    Up to 10,000 the price rounds half to even to a whole yen.  Above that it
    always moves up to the next multiple of 5 (to 30,000) or of 10, even when it
    is already on the grid.
    """
    x = col(c)
    return (F.when(x.isNull(), F.lit(None).cast("double"))
            .when(x <= 10000, F.rint(x))
            .when(x <= 30000, x - F.pmod(x, F.lit(5.0)) + F.lit(5.0))
            .otherwise(x - F.pmod(x, F.lit(10.0)) + F.lit(10.0)))


def venue_code(c: str | Column) -> Column:
    """Map a venue name to the broker's code, leaving unknown venues unchanged."""
    mapping = F.create_map(*[F.lit(x) for kv in VENUE_CODES.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, col(c)), col(c))


def digits_only(c: str | Column) -> Column:
    """True when the string is non-empty and made only of ASCII digits."""
    return F.coalesce(col(c).rlike("^[0-9]+$"), F.lit(False))
