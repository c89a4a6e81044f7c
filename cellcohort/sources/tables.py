"""Reading the delivered Parquet tables and locating shared storage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def cell_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide sample sheet as delivered: one row per delivered sample row."""
    return read_table(spark, data_dir, "cell_count")


def panel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-format counts of further populations, delivered separately."""
    return read_table(spark, data_dir, "panel_counts")


def population_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The population list with lineage, panel, display position and label."""
    return read_table(spark, data_dir, "population_panel")


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint storage.

    Jobs that persist tables, reports or streaming state default to
    ``spark.checkpoint.dir``, which a cluster points at storage every executor
    can reach. It must be set; a machine-local folder would not survive the
    loss of an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("spark.checkpoint.dir is not set; pass an explicit output folder")
    return os.path.join(base, *parts)
