"""Session set-up and the shared work folder for written tables.

Jobs that write tables (cleaned, prepared, filled) or cut lineage write under
the folder named by ``spark.checkpoint.dir``. On a cluster that setting must
point at shared storage; it is only invented here, as a fresh temporary
folder, when the session runs in local mode and nothing was configured.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"
# Paths handed out inside the innermost ``temporary_tables`` block.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary_tables", default=None)


def build_session(
    app_name: str = "bazaarlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and skew handling on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or a directory set on the context). In
    local mode with nothing configured, a fresh temporary folder is created and
    registered; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        try:
            root = spark.conf.get(_CHECKPOINT_KEY)
        except Exception:
            root = None
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "so written tables survive lost executors"
            )
        root = tempfile.mkdtemp(prefix="bazaarlens-")
    root = root.rstrip("/")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint root for one written table."""
    path = f"{checkpoint_root(spark)}/bazaarlens/{name}-{uuid.uuid4().hex}"
    if (made := _temporary.get()) is not None:
        made.append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the work tables written inside the block when it ends.

    A job's result may still read them, so write or collect it inside the block:

        with temporary_tables(spark):
            knn_neighbors(spark, data_dir).write.parquet(target)

    Only paths that ``fresh_path`` made inside this block are removed.
    """
    made: list[str] = []
    token = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(token)
        hadoop = spark.sparkContext._jsc.hadoopConfiguration()
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(hadoop).delete(folder, True)


def write_and_reload(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared path and read it back.

    This cuts the lineage (a lost executor re-reads files instead of
    recomputing the plan) and fixes any random assignment made in ``df``.
    """
    return df.sparkSession.read.parquet(write_table(df, name))


def write_table(df: DataFrame, name: str) -> str:
    """Write ``df`` as Parquet to a fresh shared path and return the path."""
    path = fresh_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def in_parts(df: DataFrame, most: int) -> DataFrame:
    """``df`` dealt anew into parts of about ``most`` rows if one of its parts is larger.

    A compact file can hold millions of rows that take many times its size in the
    memory of the one task that reads it.
    """
    sizes = df.groupBy(F.spark_partition_id().alias("part")).agg(F.count(F.lit(1)).alias("rows"))
    largest, rows = sizes.agg(F.max("rows"), F.sum("rows")).first()
    return df.repartition(-(-rows // most)) if (largest or 0) > most else df
