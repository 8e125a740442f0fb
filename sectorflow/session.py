"""Session construction and the shared work folder used for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.legacy.javaCharsets": "true",
}


def build_session(master: str | None = None, app_name: str = "sectorflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    On a cluster leave ``master`` unset so the launcher decides; shuffle
    partition counts are left to AQE unless ``conf`` overrides them.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster that setting must point at storage every executor can reach.
    Only a local-mode session without the setting gets a fresh private folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "before running jobs that write tables")
        root = tempfile.mkdtemp(prefix="sectorflow-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/sectorflow/{name}-{uuid.uuid4().hex[:12]}"


_MATERIALIZED: dict[tuple, tuple] = {}


def table_state(spark: SparkSession, path: str) -> tuple | None:
    """Change time, size and number of files of a table; ``None`` if there is none."""
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    summary = fs.getContentSummary(p)
    return fs.getFileStatus(p).getModificationTime(), summary.getLength(), summary.getFileCount()


def materialize(spark: SparkSession, key: tuple, build, inputs: list[str]) -> DataFrame:
    """The result of ``build()`` as a Parquet table, computed again only when ``inputs`` changed.

    The table goes to a new folder under the shared checkpoint root.  Jobs over the same landed
    tables read it with column pruning and filters, and a lost executor does not force a
    recomputation from the raw tables.  ``inputs`` are the paths of the tables it derives from.
    """
    full = (spark.sparkContext.applicationId, *key)
    state = tuple(table_state(spark, path) for path in inputs)
    known = _MATERIALIZED.get(full)
    if known is None or known[0] != state:
        path = work_dir(spark, str(key[1]))
        df = build()
        df.write.parquet(path)
        known = _MATERIALIZED[full] = state, spark.read.schema(df.schema).parquet(path)
    return known[1]


def forget_materialized() -> None:
    """Drop the per-session results of ``materialize`` (for timing runs)."""
    _MATERIALIZED.clear()
