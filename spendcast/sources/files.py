"""Moving and removing files that a job made itself, on whatever file system the session uses."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop


def exists(spark: SparkSession, path: str) -> bool:
    files, hadoop = _path(spark, path)
    return files.exists(hadoop)


def publish(spark: SparkSession, staged: str, path: str) -> None:
    """Give a finished folder its final name in one step; an existing one is never replaced."""
    files, target = _path(spark, path)
    if files.exists(target):
        raise FileExistsError(f"{path} exists already")
    files.mkdirs(target.getParent())
    if not files.rename(_path(spark, staged)[1], target):
        raise OSError(f"cannot move {staged} to {path}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job wrote in this run."""
    files, hadoop = _path(spark, path)
    files.delete(hadoop, True)


def data_folders(spark: SparkSession, root: str) -> list[str]:
    """The folders under ``root`` that hold files, relative to it, in name order."""
    files, top = _path(spark, root)
    found, waiting = [], [(top, "")]
    while waiting:
        folder, name = waiting.pop()
        entries = list(files.listStatus(folder))
        if any(entry.isFile() for entry in entries):
            found.append(name)
        waiting += [(entry.getPath(), f"{name}/{entry.getPath().getName()}".lstrip("/")) for entry in entries if entry.isDirectory()]
    return sorted(found)


def copy_files(spark: SparkSession, source: str, target: str) -> None:
    """Copy the files directly in ``source`` into ``target`` as they are."""
    (files, folder), (other_files, other) = _path(spark, source), _path(spark, target)
    copy = spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy
    other_files.mkdirs(other)
    for entry in files.listStatus(folder):
        if entry.isFile():
            copy(files, entry.getPath(), other_files, other, False, True, spark.sparkContext._jsc.hadoopConfiguration())
