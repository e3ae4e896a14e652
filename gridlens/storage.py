"""Where jobs keep the tables they write.

Jobs write their stage tables, run logs and stream checkpoints below the
shared folder the cluster names in ``spark.checkpoint.dir``.  The setting is
read from the session; the library never falls back to a machine-local
folder, because on a cluster a local folder is not visible to every executor
and disappears with the machine.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Falls back to the context's checkpoint directory when the setting was
    given through ``SparkContext.setCheckpointDir``.  Raises when neither is
    set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "their tables and checkpoints"
        )
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` stored below the shared folder, so that a lost executor repeats nothing before it."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def fingerprint(*parts: object) -> str:
    """Short stable digest of the inputs and parameters of a stage."""
    h = hashlib.sha1("|".join(str(p) for p in parts).encode("utf-8"))
    return h.hexdigest()[:12]


def stage_path(spark: SparkSession, name: str, *inputs: object) -> str:
    """Folder for a stage table keyed by its name and input fingerprint."""
    return f"{shared_root(spark)}/gridlens/{name}/{fingerprint(name, *inputs)}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def source_version(spark: SparkSession, path: str) -> str:
    """Path, size and modification time of an input, for stage fingerprints.

    A stage table is reused only while its inputs are unchanged.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return f"{path}:missing"
    st = fs.getContentSummary(p)
    mtime = fs.getFileStatus(p).getModificationTime()
    return f"{path}:{st.getLength()}:{st.getFileCount()}:{mtime}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table was fully written (Spark leaves ``_SUCCESS``)."""
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def mark_file(spark: SparkSession, path: str) -> None:
    """Create an empty file on the cluster file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p).close()


def materialize(df, path: str, partition_by: list[str] | None = None, reuse: bool = True,
                spark: SparkSession | None = None, on_write=None) -> DataFrame:
    """Write a stage table once and read it back.

    ``df`` is a DataFrame or a function returning one; a function is only
    called (and its plan only built) when the table is not stored yet.
    When a completed table exists at ``path`` and ``reuse`` is true, the
    costly plan is not run again.  Reading back also cuts the lineage, so
    later stages restart from the table and not from the raw feeds when an
    executor is lost.  ``on_write(stored)`` runs checks on a freshly
    written table; a table that fails them is written anew next time.
    """
    if spark is None:
        spark = df.sparkSession
    checked = os.path.join(path, "_CHECKED")
    if not (reuse and is_complete(spark, path) and (on_write is None or path_exists(spark, checked))):
        frame = df() if callable(df) else df
        writer = frame.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if on_write is not None:
            on_write(spark.read.parquet(path))
            mark_file(spark, checked)
    return spark.read.parquet(path)
