"""Listing a folder through the Hadoop file system the session uses, so the
same code lists local folders, HDFS or object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _opened(spark: SparkSession, path: str):
    """The Hadoop path and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folder_exists(spark: SparkSession, folder: str) -> bool:
    path, fs = _opened(spark, folder)
    return fs.exists(path)


def list_folder(spark: SparkSession, folder: str) -> list[tuple[str, bool]]:
    """(name, is_folder) of the entries directly inside ``folder``."""
    path, fs = _opened(spark, folder)
    return sorted((status.getPath().getName(), status.isDirectory())
                  for status in fs.listStatus(path))


def create_empty_file(spark: SparkSession, file: str) -> None:
    """Create ``file``, which must not exist yet; other readers see it at once
    or not at all."""
    path, fs = _opened(spark, file)
    fs.create(path, False).close()
