"""Session helpers: table loading and the shared work folder.

Jobs that persist state (saved models, appended ratings, stream checkpoints,
exported files) write below one shared folder.  On a cluster that folder is the
one named by ``spark.checkpoint.dir``; it must live on a file system every
executor can reach.  A local session that names none gets a private folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL_FALLBACK: dict[str, str] = {}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context).  Without either, a local session gets a private folder and a
    cluster session is an error, since its executors could not see one.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            base = None
    if not base:
        current = sc.getCheckpointDir()
        if current:
            base = os.path.dirname(current.rstrip("/"))
    if not base:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        key = sc.applicationId
        if key not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="marquee-")
        base = _LOCAL_FALLBACK[key]
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base.rstrip("/") + "/checkpoints")
    return base.rstrip("/")


def _located(spark: SparkSession, path: str):
    """The path and its file system, whichever of those that Spark reads it is on."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = found.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.makeQualified(found), files


def path_exists(spark: SparkSession, path: str) -> bool:
    found, files = _located(spark, path)
    return files.exists(found)


def is_folder(spark: SparkSession, path: str) -> bool:
    found, files = _located(spark, path)
    return files.exists(found) and files.getFileStatus(found).isDirectory()


def folder_tag(spark: SparkSession, folder: str) -> str:
    """A short name for a folder, the same from every working directory."""
    return hashlib.sha1(_located(spark, folder)[0].toString().encode()).hexdigest()[:12]


def table_stamp(spark: SparkSession, folder: str, name: str) -> str:
    """Changes whenever a file of the table is added, removed or rewritten."""
    found, files = _located(spark, f"{folder.rstrip('/')}/{name}.parquet")
    listed, stamps = files.listFiles(found, True), []
    while listed.hasNext():
        file = listed.next()
        stamps.append(f"{file.getPath().toString()}:{file.getLen()}:{file.getModificationTime()}")
    return hashlib.sha1("|".join(sorted(stamps)).encode()).hexdigest()[:16]


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path below the shared folder (not created)."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


@contextmanager
def passing_dir(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A new folder path as from ``fresh_dir``, whose files are removed at the end of the ``with`` block."""
    path = fresh_dir(spark, purpose)
    try:
        yield path
    finally:
        found, files = _located(spark, path)
        files.delete(found, True)


def let_go(spark: SparkSession) -> None:
    """Free the disk of shuffles and stored blocks whose frames are no longer in use.

    Spark removes them once the driver's JVM has collected those frames, which can take until long after a
    large job when the driver itself needs little memory.
    """
    spark._jvm.System.gc()


def stable_dir(spark: SparkSession, purpose: str) -> str:
    """A fixed folder below the shared folder, reused across calls."""
    return f"{shared_dir(spark)}/{purpose}"
