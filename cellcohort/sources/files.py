"""Small file operations on whatever storage Spark reads, through its own file-system classes."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder and all it holds. Only for folders that the caller wrote in this run."""
    files, place = _at(spark, path)
    files.delete(place, True)


def remove_at_end(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote when the application ends."""
    files, place = _at(spark, path)
    files.deleteOnExit(place)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file in one step, so that readers see either nothing or all of it."""
    files, place = _at(spark, path)
    files.create(place, True).close()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of files and folders that match a pattern with ``*``, sorted."""
    files, place = _at(spark, pattern)
    return sorted(found.getPath().toString() for found in files.globStatus(place) or [])
