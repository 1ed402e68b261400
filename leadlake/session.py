"""Session-level helpers: the shared work folder and file-system checks."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


class OnDemand(Mapping):
    """Named DataFrames that are made when asked for, so a job reads and plans only those it uses."""

    def __init__(self, made_by: Mapping[str, Callable[[], DataFrame]]):
        self._made_by = made_by

    def __getitem__(self, name: str) -> DataFrame:
        return self._made_by[name]()

    def __iter__(self) -> Iterator[str]:
        return iter(self._made_by)

    def __len__(self) -> int:
        return len(self._made_by)


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that need scratch space (checkpoints, per-run warehouses) write below
    it, so every executor of a cluster sees the same files. It is never guessed:
    a session without the setting is rejected.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the work root for one run of a job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def qualified_path(spark: SparkSession, path: str) -> str:
    """A path with its file system's scheme and address, without a final slash."""
    fs, hpath = _fs_path(spark, path)
    return str(fs.makeQualified(hpath).toString()).rstrip("/")


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in ``path``, sorted (empty when it does not exist)."""
    fs, hpath = _fs_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isFile()) if fs.exists(hpath) else []


def discard_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder of intermediate rows; only for one that the caller made itself in the same run."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def write_once(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file if none has that name yet; of several writers at once, only one gets True."""
    jvm = spark.sparkContext._jvm
    fs, target = _fs_path(spark, path)
    fs.mkdirs(target.getParent())
    if fs.getUri().getScheme() == "file":
        # Hadoop's local renames are not atomic; a hard link is.
        name = target.toUri().getPath()
        complete = f"{name}.{uuid.uuid4().hex}.tmp"
        with open(complete, "x", encoding="utf-8") as file:
            file.write(text)
        try:
            os.link(complete, name)
        except FileExistsError:
            return False
        finally:
            os.remove(complete)
        return True
    complete = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(complete)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_overwrite = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(fs.makeQualified(complete), fs.makeQualified(target), no_overwrite)
    except Py4JJavaError as error:
        fs.delete(complete, False)
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise
    return True
