"""Versioned stage tables on the cluster's shared storage.

Every job that hands a table to a later job writes it here.  A write never
deletes anything: each write goes to a fresh version folder under the table's
folder, and a version counts once Spark has written its ``_SUCCESS`` marker.
Readers take the newest committed version, so a rerun replaces a table for
every later reader, and a write cut short by a lost driver is simply ignored.

The root is taken from the session:

* ``votelens.stage.dir`` if set, else
* ``<spark.checkpoint.dir>/votelens-stages``.

``spark.checkpoint.dir`` names the shared folder of the cluster.  Only when it
is unset and Spark runs in local mode (tests, a laptop) does
:func:`checkpoint_root` make a private folder and set it.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

STAGE_DIR_KEY = "votelens.stage.dir"
CHECKPOINT_KEY = "spark.checkpoint.dir"

# Private checkpoint folders made for local sessions that have no shared folder.
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    In local mode an unset folder is replaced by a new private one; on a
    cluster an unset folder is an error, since executors need shared storage.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_KEY, None) or _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"{CHECKPOINT_KEY} is not set; point it at a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="votelens-checkpoint-")
        _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def stage_root(spark: SparkSession) -> str:
    """Root folder of the stage tables."""
    explicit = spark.conf.get(STAGE_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_root(spark) + "/votelens-stages"


def dataset_id(data_dir: str) -> str:
    """A short stable name for an input folder, so stages of different inputs never mix."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is a folder of part files rather than one file."""
    jpath, fs = _fs(spark, path)
    return fs.getFileStatus(jpath).isDirectory()


def file_version(spark: SparkSession, path: str) -> tuple[int, int, int] | None:
    """When a file or folder last changed, its bytes and its number of files; None if it is missing."""
    jpath, fs = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    content = fs.getContentSummary(jpath)
    return fs.getFileStatus(jpath).getModificationTime(), content.getLength(), content.getFileCount()


def committed_versions(spark: SparkSession, table_path: str) -> list[str]:
    """Committed version folders of a table, oldest first."""
    jpath, fs = _fs(spark, table_path)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v"):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(name)
    return sorted(found)


def latest_version_path(spark: SparkSession, table_path: str) -> str | None:
    versions = committed_versions(spark, table_path)
    return f"{table_path}/{versions[-1]}" if versions else None


def write_version(df: DataFrame, table_path: str) -> str:
    """Write ``df`` as a new version of the table and return its folder."""
    version = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = f"{table_path}/{version}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_latest(spark: SparkSession, table_path: str, schema=None) -> DataFrame | None:
    path = latest_version_path(spark, table_path)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


class StageStore:
    """Stage tables of one input data set.

    ``write(name, df)`` stores a new version and returns the stored table read
    back, which also ends the lineage of ``df`` for the jobs that follow.
    """

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        self.spark = spark
        self.root = f"{root or stage_root(spark)}/{dataset_id(data_dir)}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        return self.spark.read.parquet(write_version(df, self.path(name)))

    def read(self, name: str) -> DataFrame | None:
        return read_latest(self.spark, self.path(name))
