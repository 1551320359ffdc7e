"""Small file-system helpers over Hadoop's FileSystem, so they work on any cluster store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path_and_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return hpath, fs


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _path_and_fs(spark, path)
    return bool(fs.exists(hpath))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; empty when it does not exist."""
    hpath, fs = _path_and_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def create_marker(spark: SparkSession, path: str) -> None:
    """An empty file, with the folders above it."""
    hpath, fs = _path_and_fs(spark, path)
    fs.create(hpath, False).close()


def move_files(spark: SparkSession, folder: str, target: str) -> None:
    """Move the data files right under ``folder`` into ``target``; called again after a stop, it moves the rest."""
    source, fs = _path_and_fs(spark, folder)
    goal, _ = _path_and_fs(spark, target)
    fs.mkdirs(goal)
    for file in fs.listStatus(source):
        path = file.getPath()
        if file.isFile() and not path.getName().startswith(("_", ".")) and not fs.rename(path, goal):
            raise OSError(f"{path} can't be moved to {target}")


def delete_own_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created itself (callers never pass user paths here)."""
    hpath, fs = _path_and_fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
