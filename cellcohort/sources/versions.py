"""Complete versions of the study tables, switched for all readers at once.

A version is a numbered folder with one Parquet table in each subfolder. Its marker
file is created after every table is written; readers take the highest number with
a marker. A stop before that leaves the earlier version current and whole, and the
next publication starts under a new number. Earlier versions stay readable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cellcohort.sources.files import create_marker, matching
from cellcohort.sources.store import write_tables

MARKER = "_PUBLISHED"


def _numbers(paths: list[str]) -> list[int]:
    return [int(part.removeprefix("version=")) for path in paths for part in path.split("/") if part.startswith("version=")]


def published_versions(spark: SparkSession, store_dir: str) -> list[int]:
    """Numbers of the complete versions, oldest first."""
    return _numbers(matching(spark, os.path.join(store_dir, "version=*", MARKER)))


def version_dir(store_dir: str, version: int) -> str:
    """The folder of one version's tables."""
    return os.path.join(store_dir, f"version={version:08d}")


def publish(spark: SparkSession, tables: dict[str, DataFrame], store_dir: str) -> int:
    """Write ``tables`` as a new version, make it the current one and return its number."""
    version = max(_numbers(matching(spark, os.path.join(store_dir, "version=*"))), default=0) + 1
    folder = version_dir(store_dir, version)
    write_tables(tables, folder, "errorifexists")
    create_marker(spark, os.path.join(folder, MARKER))
    return version


def read_version(spark: SparkSession, store_dir: str, version: int | None = None) -> dict[str, DataFrame]:
    """The tables of a published version, by default the current one."""
    known = published_versions(spark, store_dir)
    chosen = version if version is not None else max(known, default=None)
    if chosen not in known:
        raise FileNotFoundError(f"no published version {'' if version is None else version} in {store_dir}")
    folder = version_dir(store_dir, chosen)
    names = [path.rstrip("/").rsplit("/", 1)[1] for path in matching(spark, os.path.join(folder, "*"))]
    return {name: spark.read.parquet(os.path.join(folder, name)) for name in names if name != MARKER}
