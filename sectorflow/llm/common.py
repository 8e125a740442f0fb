"""Table access, written intermediate results and labelled samples shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.session import work_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a new folder under the shared checkpoint folder; the table read back, and the folder."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    schema = df.schema
    df.write.parquet(path)
    return spark.read.schema(schema).parquet(path), path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    The written copy cuts the lineage, survives lost executors, and gives joins a plain
    scan on both sides, which lets adaptive execution split a hot key.
    """
    return written(df, name)[0]


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a folder that ``written`` made in this run, once nothing reads it any more."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def crc_fold(key: Column, folds: int, fold: int) -> Column:
    """True where crc32 of the key as text falls in ``fold``; false for a null key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, max_rows: int,
                   folds: int, held_fold: int) -> DataFrame:
    """(doc_id, text, label) of about ``max_rows`` labelled documents outside the held-out fold.

    Rows are chosen by a hash of doc_id, so the sample spreads over the whole table and is the
    same on every run.  Rows without doc_id, text or label are left out; of several labels for
    one document the largest counts.
    """
    usable = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()
                           & ~crc_fold(F.col("doc_id"), folds, held_fold))
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    share = min(1.0, max_rows / max(1, usable.count()))
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30))
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull() & chosen)
    return texts.join(F.broadcast(usable.where(chosen)), "doc_id")  # bounded by max_rows, so no text moves
