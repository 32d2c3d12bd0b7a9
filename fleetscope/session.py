"""Session-level settings the jobs rely on."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Iterative operators cut lineage there and streaming jobs keep their
    progress there.  A session that names none gets a folder below its
    warehouse, which a cluster shares as well.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), f"checkpoints-{uuid.uuid4().hex}")
        spark.conf.set("spark.checkpoint.dir", path)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def full_uri(spark: SparkSession, path: str) -> str:
    """``path`` with the file system that Spark finds it on, for readers and writers outside Spark."""
    fs, hpath = _fs(spark, path)
    return fs.makeQualified(hpath).toString()


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system Spark reads it from."""
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def list_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Names of the files directly in ``path``, with their full paths."""
    fs, hpath = _fs(spark, path)
    return {st.getPath().getName(): st.getPath().toString() for st in fs.listStatus(hpath) if st.isFile()}


def list_dirs(spark: SparkSession, path: str, complete_only: bool = True) -> list[str]:
    """Names of the sub-folders of ``path`` (those holding a ``_SUCCESS`` marker by default)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    names = []
    for st in fs.listStatus(hpath):
        if st.isDirectory() and (not complete_only
                                 or fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))):
            names.append(st.getPath().getName())
    return sorted(names)
