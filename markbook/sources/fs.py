"""Small file-system helpers on the cluster's Hadoop file system, and the shared
work folder named by the session's ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def qualified(spark: SparkSession, path: str) -> str:
    fs, p = _path(spark, path)
    return str(fs.makeQualified(p).toString())


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When a local session names none, a fresh local folder is made and set as the
    checkpoint folder. On a cluster that is an error, as executors would write to
    folders of their own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="markbook-"))
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared root for one run."""
    return f"{shared_root(spark).rstrip('/')}/markbook/{name}-{uuid.uuid4().hex}"


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds an entry a table reader would see (a name not
    starting with ``_`` or ``.``)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return False
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """The folders directly under ``path``; none if it does not exist."""
    fs, p = _path(spark, path)
    return [str(s.getPath()) for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []
