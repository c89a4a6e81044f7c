"""Responder against non-responder rank tests and the distributions behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcohort.functions.columns import series_label
from cellcohort.operators.boxplot import box_outliers, box_statistics
from cellcohort.operators.cohort import BASELINE_COHORT, cohort_keys
from cellcohort.operators.compare import compare_groups, responder_table
from cellcohort.operators.ranks import join_on_keys, pooled_midranks, value_summary
from cellcohort.plans.summary import current_sheet, responder_cohort_rows, summary_rows
from cellcohort.study import CORE_POPULATIONS, DEFAULT_ALPHA, RESPONDER_ARMS


def compare_responders(rows: DataFrame, keys: list[str], alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """The responder comparison of percentage per group of ``keys``, with report column names."""
    stats = compare_groups(rows, keys, "response", "percentage", RESPONDER_ARMS, alpha)
    return responder_table(stats, keys)


def responder_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per core population, responders against non-responders of the melanoma, miraclib, PBMC cohort.

    Time points are pooled, so a subject's samples count separately; p-values
    are not adjusted for the five tests. Ordered by p-value (missing last),
    then population.
    """
    out = compare_responders(responder_cohort_rows(spark, data_dir), ["population"])
    return out.orderBy(F.asc_nulls_last("p_value"), "population")


def comparison_by_timepoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """The responder comparison per time point and core population instead of pooling time points."""
    return compare_responders(responder_cohort_rows(spark, data_dir), ["time_from_treatment_start", "population"])


def comparison_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """The responder comparison per project and core population; small projects get the exact p."""
    return compare_responders(responder_cohort_rows(spark, data_dir), ["project", "population"])


def comparison_all_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The responder comparison for every case-folded condition, treatment and sample type at once."""
    rows = cohort_keys(summary_rows(spark, data_dir, F.col("response").isin(*RESPONDER_ARMS)))
    return compare_responders(rows, ["condition_key", "treatment_key", "sample_type_key", "population"])


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of each core population's cohort percentage per response arm."""
    stats = box_statistics(responder_cohort_rows(spark, data_dir), ["population", "response"], "percentage")
    return stats.select(
        "population",
        "response",
        series_label("population", "response").alias("label"),
        "n",
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "n_outliers",
    )


def box_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The values behind each box: every non-NULL cohort percentage with its series.

    Series run over the core populations in display order, responders before
    non-responders, numbered from 1; ``label`` is the series' plot label.
    """
    rows = responder_cohort_rows(spark, data_dir).where(F.col("percentage").isNotNull())
    order = F.array(*[F.lit(p) for p in CORE_POPULATIONS])
    first, _ = RESPONDER_ARMS
    series = (F.array_position(order, F.col("population")) - 1) * 2 + F.when(F.col("response") == first, 1).otherwise(2)
    return rows.select(
        series.cast("long").alias("series"),
        series_label("population", "response").alias("label"),
        "population",
        "response",
        "sample",
        "percentage",
    )


def box_outlier_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort samples whose percentage lies beyond the whiskers of their population and arm."""
    out = box_outliers(responder_cohort_rows(spark, data_dir), ["population", "response"], "percentage")
    return out.select("population", "response", "sample", "percentage", "side")


def arm_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact unrounded median and mean of the cohort percentage per population and arm."""
    return value_summary(responder_cohort_rows(spark, data_dir), ["population", "response"], "percentage")


def cohort_midranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tie-averaged rank of every non-NULL cohort percentage among both arms of its population."""
    ranked = pooled_midranks(responder_cohort_rows(spark, data_dir), ["population"], "percentage")
    return ranked.select("population", "sample", "response", "percentage", "midrank")


def population_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each core population's cohort share per arm and time point: sizes, mean and median."""
    rows = responder_cohort_rows(spark, data_dir)
    keys = ["population", "response", "time_from_treatment_start"]
    summary = value_summary(rows, keys, "percentage")
    subjects = rows.groupBy(*keys).agg(F.count_distinct("subject").alias("n_subjects"))
    out = join_on_keys(summary, subjects, keys)
    return out.select(
        *keys,
        F.col("n").alias("n_samples"),
        "n_subjects",
        F.round("mean", 6).alias("mean_percentage"),
        F.round("median", 6).alias("median_percentage"),
    )


def baseline_rank_test_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact two-sided rank test of baseline B-cell counts, responders against non-responders, per project.

    Only projects whose arms are both non-empty, whose smaller arm has at most
    8 values and whose values never tie are reported.
    """
    base = current_sheet(spark, data_dir, BASELINE_COHORT.predicate())
    rows = base.where(F.col("response").isin(*RESPONDER_ARMS) & F.col("b_cell").isNotNull())
    stats = compare_groups(rows, ["project"], "response", "b_cell", RESPONDER_ARMS, places=None)
    eligible = (
        (F.col("n1") > 0) & (F.col("n2") > 0) & (F.least("n1", "n2") <= 8) & (F.col("tie_term") == 0)
    )
    return stats.where(eligible).select(
        "project", F.col("n1").alias("n_x"), F.col("n2").alias("n_y"), "u", "p_value"
    )


def significant_populations(spark: SparkSession, data_dir: str, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """One row: how many populations the responder comparison flags, listed by ascending p, and a message."""
    flagged = compare_responders(responder_cohort_rows(spark, data_dir), ["population"], alpha).where(
        F.col("significant_p_lt_0_05")
    )
    ordered = F.array_sort(F.collect_list(F.struct("p_value", "population")))
    names = F.array_join(F.transform(ordered, lambda x: x["population"]), ", ")
    one = flagged.agg(F.count(F.lit(1)).cast("long").alias("n_significant"), names.alias("_names"))
    populations = F.when(F.col("n_significant") > 0, F.col("_names"))
    message = F.when(
        F.col("n_significant") > 0, F.concat(F.lit(f"Significant populations at p < {alpha}: "), F.col("_names"))
    ).otherwise(F.lit(f"No populations are significant at p < {alpha}."))
    return one.select("n_significant", populations.alias("populations"), message.alias("message"))
