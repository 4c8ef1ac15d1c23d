"""Shared storage and small planning helpers used across the package.

Jobs that write (lake months, catalog tables, stream checkpoints) need a
folder every executor can reach.  That folder is the one the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
folder of its own, because there every task runs on one machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, the one all executors share.

    A local session with no checkpoint folder gets a fresh temporary one; a
    cluster session without the setting is an error, since a machine-local
    folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripmart-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder (created lazily by writers)."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code on the driver can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def fresh_database(spark: SparkSession, prefix: str = "tripmart") -> str:
    """Create an empty database stored under the shared folder and return its name."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    location = fresh_folder(spark, name)
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet file or folder holding table ``name`` in ``folder``."""
    return os.path.join(folder, f"{name}.parquet")
