"""Tables the jobs write: append-only histories, current-state snapshots, per-date tables.

Histories: each run adds its rows and nothing is rewritten.

A history is a Parquet folder partitioned by ``date``.  Every append is one
write job that only adds files; Spark's file committer publishes a job's
files when the job commits, so a failed run or a lost executor leaves no
half-written rows behind.  Runs may carry different columns (a later stage
adds one, an older run lacks it): the folder is read with ``mergeSchema`` and
a column a run did not write reads as null, which is the union by name of
every run.  Rows are never de-duplicated: appending the same rows twice keeps
both copies, as a ledger should.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sectorflow.session import work_dir
from sectorflow.sources.history import path_exists


def append_history(rows: DataFrame, path: str, partition_by: tuple[str, ...] = ("date",)) -> None:
    """Append ``rows`` to the history at ``path``, creating it on the first run.

    Rows are clustered by the partition columns first, so each run adds one
    file per partition value instead of one per task and value.
    """
    (rows.repartition(*partition_by)
     .write.mode("append").partitionBy(*partition_by).parquet(path))


def stored_run(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new folder and read back, for a run that uses them more than once."""
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_history(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame | None:
    """Every appended row, with the merged schema of all runs; ``None`` if no row was appended.

    An append of no rows to a partitioned history writes no data file, so a
    history can exist and still hold nothing.  ``columns`` fixes the output
    order (partition columns otherwise come last).
    """
    if not path_exists(spark, path):
        return None
    try:
        df = spark.read.option("mergeSchema", True).parquet(path)
    except AnalysisException as err:
        if "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    return df.select(*columns) if columns else df


def overwrite_snapshot(rows: DataFrame, path: str) -> None:
    """Replace the current-state table at ``path``; an empty ``rows`` resets it to empty
    with its schema."""
    rows.write.mode("overwrite").parquet(path)


def write_per_date(rows: DataFrame, path: str, dates: DataFrame) -> DataFrame:
    """Write one table per date: ``dates``, those this run covers, are replaced, others are kept.

    A covered date without rows ends up empty, so a re-run leaves no rows of an earlier one behind.
    Returns the whole table read back, which is empty if no date ever had a row.

    Dynamic partition overwrite replaces only the partitions the job writes, so re-running a day
    rewrites that day and nothing else.  It cannot empty a date: when one has to be, the rows to keep
    are staged and the whole table is replaced.
    """
    spark, mode = rows.sparkSession, "dynamic"
    if path_exists(spark, path):
        known = spark.read.schema(rows.schema).parquet(path)
        filled = rows.select("date").distinct()
        emptied = known.join(dates, "date", "left_semi").join(filled, "date", "left_anti")
        if not emptied.isEmpty():
            staged = work_dir(spark, "kept-dates")
            kept = known.join(dates.select("date").union(filled).distinct(), "date", "left_anti")
            kept.unionByName(rows).write.parquet(staged)
            rows, mode = spark.read.schema(rows.schema).parquet(staged), "static"
    (rows.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", mode)
     .partitionBy("date").parquet(path))
    return spark.read.schema(rows.schema).parquet(path)


def read_table_at(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A written table read back with ``columns`` in order."""
    return spark.read.parquet(path).select(*columns)
