"""Looking up names of files and folders on any storage that Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def exists(spark: SparkSession, path: str) -> bool:
    system, location = _open(spark, path)
    return system.exists(location)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder, sorted; none if it does not exist."""
    system, location = _open(spark, folder)
    return sorted(s.getPath().getName() for s in system.listStatus(location)) if system.exists(location) else []
