"""Session helpers: where jobs keep checkpoints and scratch output.

Iterative jobs cut their lineage with reliable checkpoints, and jobs that
need scratch output write it below the checkpoint directory the cluster names
in ``spark.checkpoint.dir``. That directory must live on shared storage so
that a lost executor does not lose the data.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, choosing one only if unset.

    A cluster names a shared folder in ``spark.checkpoint.dir``; it is used as
    is. A session with a local master gets a fresh local folder, registered
    with ``SparkContext.setCheckpointDir``; on a cluster, where executors could
    not share it, a missing setting is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root and sc.master.split("[")[0] != "local":
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="quarry-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut ``df`` from its lineage with a reliable checkpoint, computing it once.

    A reliable checkpoint is written to the shared checkpoint directory, so a
    lost executor never forces a recomputation of earlier stages. The rows
    are persisted while the checkpoint is written; otherwise Spark would
    compute them twice (once for the action, once for the files).
    """
    checkpoint_root(df.sparkSession)
    staged = df.persist(StorageLevel.MEMORY_AND_DISK)
    cut = staged.checkpoint(eager=True)
    staged.unpersist()
    return cut


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it is absent)."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def is_spark_output(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completed Spark write (a ``_SUCCESS`` marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, and the folders above it."""
    fs, p = _hadoop_path(spark, path)
    fs.create(p, True).close()


def delete_file(spark: SparkSession, path: str) -> None:
    """Delete one file that ``create_file`` made in this run."""
    fs, p = _hadoop_path(spark, path)
    fs.delete(p, False)
