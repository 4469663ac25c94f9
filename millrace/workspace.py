"""Where jobs write their intermediate and landed data.

Jobs that land data (round trips, partitioned tables, stream sinks) write under
one shared root folder.  On a cluster that root is ``spark.checkpoint.dir``,
which must name a folder every executor can reach (HDFS, S3, a shared mount).
Only a local-mode session without that setting gets a private temporary root,
which is then also registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder jobs may write to, creating a local one if allowed."""
    sc = spark.sparkContext
    root = sc.getConf().get(_CONF_KEY, None)
    if not root:
        try:
            root = spark.conf.get(_CONF_KEY, None)
        except Exception:
            root = None
    if root and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    if not root:
        root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_CONF_KEY} is not set; point it at a folder all executors share"
        )
    root = tempfile.mkdtemp(prefix="millrace-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the shared root, unique to this call."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def list_files(spark: SparkSession, folder: str, suffix: str | None = None) -> list[str]:
    """Names of the data files directly in a folder, through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith((".", "_")):
            if suffix is None or name.endswith(suffix):
                names.append(name)
    return sorted(names)


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem and Path objects for a path (any scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomic rename on file systems that support it (HDFS, local)."""
    fs, s = hadoop_fs(spark, src)
    _, d = hadoop_fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Rename, or raise an error if the file system refuses."""
    if not rename(spark, src, dst):
        raise RuntimeError(f"could not move {src} to {dst}")


def write_marker(spark: SparkSession, folder: str, name: str = "_SUCCESS") -> None:
    fs, hpath = hadoop_fs(spark, folder.rstrip("/") + "/" + name)
    fs.create(hpath, True).close()


__all__ = [
    "shared_root",
    "new_folder",
    "list_files",
    "hadoop_fs",
    "exists",
    "rename",
    "move",
    "write_marker",
]
