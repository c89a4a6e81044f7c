"""The open population set: core count columns plus separately delivered panel populations.

Panel rows are reduced to one per (sample, population) (latest batch wins,
then the larger count, a NULL count last) and kept only for current samples
and for populations that are not core column names. The sample total then
covers core and panel counts alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellcohort.functions.columns import percentage
from cellcohort.operators.boxplot import box_statistics
from cellcohort.operators.cohort import RESPONDER_COHORT
from cellcohort.plans.comparison import compare_responders
from cellcohort.plans.summary import current_sheet
from cellcohort.sources.tables import panel_counts, population_panel
from cellcohort.study import CORE_POPULATIONS

PANEL_SUMMARY_COLUMNS = ("sample", "population", "source", "count", "total_count", "percentage")


def latest_panel_counts(panel: DataFrame) -> DataFrame:
    """One panel row per (sample, population): latest batch, then larger count, NULL count last."""
    best = F.max(F.struct(F.col("batch"), F.col("count").isNotNull(), F.col("count"))).alias("_best")
    return panel.groupBy("sample", "population").agg(best).select(
        "sample", "population", F.col("_best.count").cast("long").alias("count")
    )


def open_set_rows(current: DataFrame, panel: DataFrame, attributes: tuple[str, ...] = ()) -> DataFrame:
    """Long rows of the open population set for the given current rows, with ``source`` and sample total.

    ``attributes`` are current-row columns carried onto every row.
    """
    core = current.select(
        "sample", *attributes, *[F.col(p).cast("long") for p in CORE_POPULATIONS]
    ).unpivot(["sample", *attributes], list(CORE_POPULATIONS), "population", "count")
    core = core.withColumn("source", F.lit("core"))
    extra = latest_panel_counts(panel.where(~F.col("population").isin(*CORE_POPULATIONS)))
    extra = extra.join(current.select("sample", *attributes), "sample", "inner").withColumn("source", F.lit("panel"))
    rows = core.unionByName(extra)
    total = F.sum("count").over(Window.partitionBy("sample"))
    return rows.withColumn("total_count", total).withColumn("percentage", percentage("count", "total_count"))


def panel_frequency_summary(spark: SparkSession, data_dir: str, where: Column | None = None) -> DataFrame:
    """Percentages of every current sample over core and panel populations together."""
    rows = open_set_rows(current_sheet(spark, data_dir, where), panel_counts(spark, data_dir))
    return rows.select(*PANEL_SUMMARY_COLUMNS)


def _cohort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_sheet(spark, data_dir, RESPONDER_COHORT.predicate())
    return open_set_rows(cur, panel_counts(spark, data_dir), ("subject", "response"))


def panel_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The responder comparison over every population of the open set in the cohort."""
    out = compare_responders(_cohort_rows(spark, data_dir), ["population"])
    return out.orderBy(F.asc_nulls_last("p_value"), "population")


def comparison_by_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The responder comparison of each sample's lymphoid and myeloid share.

    A sample's share sums the counts of the lineage's populations. Populations
    without a lineage stay in the sample total only.
    """
    lineages = population_panel(spark, data_dir).select("population", "lineage")
    counts = _cohort_rows(spark, data_dir).join(lineages, "population")
    shares = counts.groupBy("sample", "response", "total_count", "lineage").agg(F.sum("count").alias("count"))
    return compare_responders(shares.withColumn("percentage", percentage("count", "total_count")), ["lineage"])


def panel_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of listed populations in the cohort, with display position and label."""
    listed = population_panel(spark, data_dir).select("population", "position", "label")
    rows = _cohort_rows(spark, data_dir).where(F.col("percentage").isNotNull())
    rows = rows.join(listed.select("population"), "population", "left_semi")
    stats = box_statistics(rows, ["population", "response"], "percentage")
    out = stats.join(listed, "population", "inner")
    arm = F.when(F.col("response") == "yes", "resp").otherwise("non-resp")
    label = F.concat_ws("\n", F.coalesce(F.col("label"), F.col("population")), arm)
    return out.select(
        F.col("position").cast("long").alias("position"),
        "population",
        "response",
        label.alias("label"),
        "n",
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "n_outliers",
    ).orderBy("position", F.desc("response"))
