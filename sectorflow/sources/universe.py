"""The hand-kept universe file: unrelated lists side by side, padded with empty cells.

The file lies in a table with one row per line.  Every list becomes rows of one long table, in file
order: stocks and sector ETFs with their sector, outside series by kind, and the release names to
watch by country.  Codes may have been written as floats by the padding (``1301.0``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorflow.functions.exprs import numbered

# Name column and, where there is one, sector column of each list.
LISTS = {"stock": ("code", "sector"), "etf": ("etf", "etf_sector"), "fx": ("fx", None), "index": ("index", None), "commodity": ("commodity", None)}
WATCH_PREFIX = "watch_"
# Lines that are numbered together; a bucket's rows pass through one task.
BUCKET_LINES = 100_000


def _whole(c: Column) -> Column:
    """``1301.0`` as ``1301``; other text without outer blanks."""
    return F.regexp_replace(F.trim(c), r"^(\d+)\.0+$", "$1")


def split_universe(lines: DataFrame) -> DataFrame:
    """(list, country, name, sector_id, ordinal) of every entry of the file's ``lines``.

    ``list`` is a kind of instrument or ``watch``; ``ordinal`` counts from 0 within a list, by country
    for release names.  Empty cells are padding, except that a watch list ends at its first one:
    entries below it are leftovers.
    """
    watched = [c for c in lines.columns if c.startswith(WATCH_PREFIX)]
    none = F.lit(None).cast("string")
    entries = [F.struct(F.lit(name).alias("list"), none.alias("country"), F.col(f"`{c}`").alias("name"), (F.col(s) if s else none).alias("sector"))
               for name, (c, s) in LISTS.items()]
    entries += [F.struct(F.lit("watch").alias("list"), F.lit(c.removeprefix(WATCH_PREFIX).replace("_", " ")).alias("country"),
                         F.col(c).alias("name"), none.alias("sector")) for c in watched]
    cells = lines.select("row_no", F.explode(F.array(*entries)).alias("e")).select("row_no", "e.*")
    empty = F.coalesce(F.trim("name") == "", F.lit(True))
    gaps = cells.where((F.col("list") == "watch") & empty).groupBy("country").agg(F.min("row_no").alias("gap"))
    kept = cells.where(~empty).join(F.broadcast(gaps), "country", "left").where("gap is null or row_no < gap")
    # Lists follow one another in one numbering; each one's first number is taken off again.
    group = F.concat_ws("/", "list", "country")
    bucket = F.struct(group, F.floor(F.col("row_no") / BUCKET_LINES))
    placed = numbered(kept, bucket, "row_no", name="place")
    first = placed.groupBy(group.alias("group")).agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), group == F.col("group")).select(
        "list", "country", F.when(F.col("list") == "watch", F.col("name")).otherwise(_whole(F.col("name"))).alias("name"),
        _whole(F.col("sector")).try_cast("int").alias("sector_id"), (F.col("place") - F.col("first")).alias("ordinal"))
