"""Integrity jobs over the delivered tables: the study rules and the single-rule checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcohort.operators import normalize, quality
from cellcohort.sources.tables import cell_count, panel_counts, read_table


def validate_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every violation the four normalized study tables of all delivered rows would raise."""
    return quality.study_violations(cell_count(spark, data_dir))


def extract_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct projects of the sheet."""
    return normalize.extract_projects(cell_count(spark, data_dir))


def extract_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subject records of the sheet over all seven subject columns."""
    return normalize.extract_subjects(cell_count(spark, data_dir))


def extract_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sample record per delivered row."""
    return normalize.extract_samples(cell_count(spark, data_dir))


def unpivot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five long count rows per delivered row."""
    return normalize.extract_cell_counts(cell_count(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per required study column."""
    return quality.check_not_null(cell_count(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ids delivered more than once."""
    return quality.check_primary_key(cell_count(spark, data_dir))


def check_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel (sample, population) pairs counted more than once."""
    return quality.check_composite_key(panel_counts(spark, data_dir))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel counts of samples never delivered in the sheet."""
    return quality.check_foreign_key(panel_counts(spark, data_dir), cell_count(spark, data_dir))


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex and response codes outside their domains."""
    return quality.check_allowed_values(cell_count(spark, data_dir))


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative counts in the sheet and the panel feed."""
    return quality.check_non_negative(cell_count(spark, data_dir), panel_counts(spark, data_dir))


def check_subject_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects whose delivered rows disagree on their attributes."""
    return quality.check_subject_consistency(cell_count(spark, data_dir))


def composite_key_by_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generic composite-key check on order lines: (order, line number) pairs seen twice."""
    lines = read_table(spark, data_dir, "lineitem")
    return quality.duplicate_keys(lines, ["l_orderkey", "l_linenumber"]).select(
        "l_orderkey", "l_linenumber", F.col("n_rows")
    )
