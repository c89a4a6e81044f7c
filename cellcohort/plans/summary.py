"""Population shares per sample and the reports built directly on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellcohort.operators.cohort import RESPONDER_COHORT
from cellcohort.operators.composition import SUMMARY_ATTRIBUTES, SUMMARY_COLUMNS, frequency_summary, sample_totals, row_total
from cellcohort.operators.current import current_rows, current_rows_in_order
from cellcohort.sources.tables import cell_count
from cellcohort.study import CORE_POPULATIONS


def current_sheet(spark: SparkSession, data_dir: str, where: Column | None = None) -> DataFrame:
    """The wide sheet reduced to each sample's latest delivery, optionally only rows matching ``where``."""
    return current_rows(cell_count(spark, data_dir), where)


def summary_rows(spark: SparkSession, data_dir: str, where: Column | None = None) -> DataFrame:
    """Unordered frequency summary rows of the current samples (matching ``where``)."""
    return frequency_summary(current_sheet(spark, data_dir, where)).select(*SUMMARY_COLUMNS)


def frequency_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each core population's percentage of its sample, ordered by sample and population.

    The samples are ordered before their populations become rows, five times as many.
    """
    columns = ["sample", "received_at", *SUMMARY_ATTRIBUTES, *CORE_POPULATIONS]
    samples = current_rows_in_order(cell_count(spark, data_dir).select(*columns))
    return frequency_summary(samples, sorted(CORE_POPULATIONS)).select(*SUMMARY_COLUMNS)


def responder_cohort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows of the melanoma, miraclib, PBMC cohort with response yes or no, all time points."""
    return summary_rows(spark, data_dir, RESPONDER_COHORT.predicate())


def sample_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total core count and number of counted populations of every current sample."""
    return sample_totals(current_sheet(spark, data_dir))


def zero_total_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current samples whose core total is 0 or NULL, so their percentages are undefined."""
    cur = current_sheet(spark, data_dir).withColumn("total_count", row_total(CORE_POPULATIONS))
    zero = cur.where(F.col("total_count").isNull() | (F.col("total_count") == 0))
    return zero.select("sample", "subject", "total_count", RESPONDER_COHORT.flag().alias("in_cohort"))


def study_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct samples, distinct subjects and rows of the frequency summary, in one row."""
    return summary_rows(spark, data_dir).agg(
        F.count_distinct("sample").alias("n_samples"),
        F.count_distinct("subject").alias("n_subjects"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def sample_drilldown(spark: SparkSession, data_dir: str, sample: str | None = None) -> DataFrame:
    """One sample's total and each core population's count and percentage.

    Without ``sample`` the smallest current sample id (as text) is shown.
    """
    rows = summary_rows(spark, data_dir).select("sample", "total_count", "population", "count", "percentage")
    if sample is not None:
        return rows.where(F.col("sample") == sample)
    first = rows.agg(F.min("sample").alias("_pick"))
    return rows.join(first, rows["sample"] == first["_pick"]).drop("_pick")


def first_sample_ids(spark: SparkSession, data_dir: str, k: int = 200) -> DataFrame:
    """The ``k`` smallest distinct sample ids of the summary, with their 1-based position."""
    ids = summary_rows(spark, data_dir).select("sample").distinct().orderBy("sample").limit(k)
    return ids.select(F.row_number().over(Window.orderBy("sample")).cast("long").alias("position"), "sample")


def pivot_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort percentage matrix: one row per (sample, response), one column per core population.

    Rows whose percentages are all NULL (zero totals) are left out.
    """
    rows = responder_cohort_rows(spark, data_dir)
    wide = rows.groupBy("sample", "response").pivot("population", list(CORE_POPULATIONS)).agg(F.avg("percentage"))
    return wide.dropna(how="all", subset=list(CORE_POPULATIONS)).select("sample", "response", *CORE_POPULATIONS)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the delivered sheet, the frequency summary, the responder comparison and the baseline subset.

    A receipt of a load-and-analyse run, one row per table. Each count is its
    own aggregate and the four one-row results are stacked, so no join is needed.
    """
    from cellcohort.plans.baseline import baseline_rows
    from cellcohort.plans.comparison import responder_comparison

    parts = [
        ("input", cell_count(spark, data_dir)),
        ("summary", summary_rows(spark, data_dir)),
        ("comparison", responder_comparison(spark, data_dir)),
        ("baseline_subset", baseline_rows(spark, data_dir)),
    ]
    counted = [df.agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(F.lit(n).alias("table_name"), "n_rows") for n, df in parts]
    out = counted[0]
    for df in counted[1:]:
        out = out.unionByName(df)
    return out
