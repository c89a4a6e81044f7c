"""The baseline subset (time 0 of the melanoma, miraclib, PBMC cohort) and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellcohort.functions.columns import format_two_decimals
from cellcohort.operators.cohort import BASELINE_COHORT
from cellcohort.plans.summary import current_sheet

BASELINE_COLUMNS = ("project", "subject", "response", "sex", "sample", "b_cell")

# The headline metric's name: mean B-cell count of male responders at time 0.
MALE_RESPONDER_METRIC = "average_b_cells_melanoma_males_responders_time0"


def baseline_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered baseline subset: current rows at time 0 of the cohort, any response."""
    return current_sheet(spark, data_dir, BASELINE_COHORT.predicate()).select(*BASELINE_COLUMNS)


def baseline_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline samples with subject attributes and B-cell count, ordered by project, subject, sample."""
    return baseline_rows(spark, data_dir).orderBy("project", "subject", "sample")


def baseline_preview(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The first ``k`` baseline rows in saved order with their 1-based position."""
    head = baseline_subset(spark, data_dir).limit(k)
    pos = F.row_number().over(Window.orderBy("project", "subject", "sample")).cast("long")
    return head.select(pos.alias("position"), *BASELINE_COLUMNS)


def samples_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline samples (not subjects) per project."""
    rows = baseline_rows(spark, data_dir)
    return rows.groupBy("project").agg(F.count(F.lit(1)).alias("sample_count")).orderBy("project")


def subjects_by_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct baseline subjects per non-NULL response."""
    rows = baseline_rows(spark, data_dir).where(F.col("response").isNotNull())
    return rows.groupBy("response").agg(F.count_distinct("subject").alias("subject_count")).orderBy("response")


def subjects_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct baseline subjects per sex as stored."""
    rows = baseline_rows(spark, data_dir)
    return rows.groupBy("sex").agg(F.count_distinct("subject").alias("subject_count")).orderBy("sex")


def _male_responders() -> F.Column:
    return (F.col("sex") == "M") & (F.col("response") == "yes")


def subgroup_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded mean baseline B-cell count of male responders and their number of rows."""
    rows = baseline_rows(spark, data_dir)
    return rows.agg(
        F.avg(F.when(_male_responders(), F.col("b_cell"))).alias("mean_b_cell"),
        F.count_if(_male_responders()).alias("n_samples"),
    )


def subset_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline sample count and male-responder mean B-cell count as (metric, value) text rows."""
    rows = baseline_rows(spark, data_dir)
    one = rows.agg(
        F.count(F.lit(1)).cast("string").alias("baseline_sample_count"),
        format_two_decimals(F.avg(F.when(_male_responders(), F.col("b_cell")))).alias(MALE_RESPONDER_METRIC),
    )
    return one.unpivot([], ["baseline_sample_count", MALE_RESPONDER_METRIC], "metric", "value")


def baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record: sample count, the three breakdowns as sorted arrays, and the headline mean.

    The three breakdowns are stacked into one small frame and folded by a
    single aggregate; the count and the mean are rebuilt from per-project
    partial sums, so the record needs no join.
    """
    rows = baseline_rows(spark, data_dir)
    male_b = F.when(_male_responders(), F.col("b_cell"))
    by_project = rows.groupBy("project").agg(
        F.count(F.lit(1)).alias("sample_count"),
        F.sum(male_b).alias("_b_sum"),
        F.count(male_b).alias("_b_n"),
    )
    by_response = (
        rows.where(F.col("response").isNotNull())
        .groupBy("response")
        .agg(F.count_distinct("subject").alias("subject_count"))
    )
    by_sex = rows.groupBy("sex").agg(F.count_distinct("subject").alias("subject_count"))
    stacked = (
        by_project.withColumn("_kind", F.lit("project"))
        .unionByName(by_response.withColumn("_kind", F.lit("response")), allowMissingColumns=True)
        .unionByName(by_sex.withColumn("_kind", F.lit("sex")), allowMissingColumns=True)
    )

    def packed(kind: str, key: str, count: str) -> F.Column:
        item = F.struct(F.col(key), F.col(count).cast("long").alias(count))
        return F.array_sort(F.collect_list(F.when(F.col("_kind") == kind, item)))

    mean = F.sum("_b_sum") / F.sum("_b_n")
    return stacked.agg(
        F.coalesce(F.sum("sample_count"), F.lit(0)).cast("long").alias("baseline_sample_count"),
        packed("project", "project", "sample_count").alias("project_counts"),
        packed("response", "response", "subject_count").alias("response_counts"),
        packed("sex", "sex", "subject_count").alias("sex_counts"),
        format_two_decimals(F.when(F.sum("_b_n") > 0, mean)).alias(MALE_RESPONDER_METRIC),
    )


def baseline_repeat_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline subjects with more than one baseline sample."""
    rows = baseline_rows(spark, data_dir)
    first = F.min(F.struct("sample", "response", "sex")).alias("_first")
    grouped = rows.groupBy("subject").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.array_sort(F.collect_list("sample")).alias("samples"),
        F.min("project").alias("project"),
        first,
    )
    return grouped.where(F.col("n_samples") > 1).select(
        "subject", "n_samples", "samples", "project", F.col("_first.response").alias("response"), F.col("_first.sex").alias("sex")
    )
