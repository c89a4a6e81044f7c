"""Views of the deliveries themselves: current rows, spellings, cohorts, subjects, lateness, batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellcohort.operators.composition import row_total
from cellcohort.operators.current import current_with_deliveries
from cellcohort.operators.quality import bad_response, bad_sex
from cellcohort.plans.summary import current_sheet
from cellcohort.sources.tables import cell_count
from cellcohort.study import CORE_POPULATIONS, REQUIRED_COLUMNS

# A row is late when it arrived more than this many days after its sample was drawn.
LATE_AFTER_DAYS = 30

CURRENT_SAMPLE_COLUMNS: tuple[str, ...] = (
    "sample",
    "project",
    "subject",
    "condition",
    "age",
    "sex",
    "treatment",
    "response",
    "sample_type",
    "time_from_treatment_start",
    *CORE_POPULATIONS,
    "batch",
    "collected_at",
    "received_at",
    "note",
    "n_deliveries",
    "first_received_at",
)


def current_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per sample with its number of deliveries and first arrival."""
    return current_with_deliveries(cell_count(spark, data_dir)).select(*CURRENT_SAMPLE_COLUMNS)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored spellings of condition, treatment and sample type with the folded value cohorts match.

    Over all delivered rows: rows and distinct subjects per spelling. The
    folded key is computed after aggregation, once per spelling.
    """
    sheet = cell_count(spark, data_dir)
    cols = ("condition", "treatment", "sample_type")
    long = sheet.select(
        "subject",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in cols])).alias("s"),
    ).select("subject", "s.column_name", "s.spelling")
    grouped = long.where(F.col("spelling").isNotNull()).groupBy("column_name", "spelling").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), F.count_distinct("subject").cast("long").alias("n_subjects")
    )
    folded = F.when(F.col("column_name") == "sample_type", F.upper("spelling")).otherwise(F.lower("spelling"))
    return grouped.select("column_name", "spelling", folded.alias("folded"), "n_rows", "n_subjects")


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples, subjects, baseline samples and zero-total samples per case-folded cohort and response."""
    cur = current_sheet(spark, data_dir)
    total = row_total(CORE_POPULATIONS)
    return cur.groupBy(
        F.lower("condition").alias("condition_key"),
        F.lower("treatment").alias("treatment_key"),
        F.upper("sample_type").alias("sample_type_key"),
        "response",
    ).agg(
        F.count(F.lit(1)).cast("long").alias("n_samples"),
        F.count_distinct("subject").cast("long").alias("n_subjects"),
        F.count_if(F.col("time_from_treatment_start") == 0).cast("long").alias("n_baseline"),
        F.count_if(total == 0).cast("long").alias("n_zero_total"),
    )


def subject_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject: current samples, baseline samples, time points, collection range and projects."""
    cur = current_sheet(spark, data_dir)
    return cur.groupBy("subject").agg(
        F.min("project").alias("project"),
        F.count_distinct("project").cast("long").alias("n_projects"),
        F.count(F.lit(1)).cast("long").alias("n_samples"),
        F.count_if(F.col("time_from_treatment_start") == 0).cast("long").alias("n_baseline"),
        F.array_sort(F.collect_set(F.col("time_from_treatment_start").cast("long"))).alias("time_points"),
        F.min("collected_at").alias("first_collected_at"),
        F.max("collected_at").alias("last_collected_at"),
    )


def _is_late(days: int = LATE_AFTER_DAYS) -> Column:
    delay = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("collected_at"))
    return delay > F.lit(days * 86_400 * 1_000_000)


def late_arrivals(spark: SparkSession, data_dir: str, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Distinct deliveries that arrived more than ``days`` days after collection, with the delay."""
    sheet = cell_count(spark, data_dir).select("sample", "received_at", "collected_at", "batch")
    late = sheet.where(_is_late(days)).groupBy("sample", "received_at").agg(
        F.first("collected_at").alias("collected_at"),
        F.first("batch").alias("batch"),
        F.count(F.lit(1)).cast("long").alias("n_copies"),
    )
    delay = (F.unix_micros("received_at") - F.unix_micros("collected_at")).cast("double") / 86_400e6
    return late.select("sample", "received_at", "collected_at", "batch", delay.alias("delay_days"), "n_copies")


def row_is_invalid(columns: tuple[str, ...] = REQUIRED_COLUMNS) -> Column:
    """A required column missing, a code outside its domain or a negative count."""
    missing = [F.col(c).isNull() for c in columns]
    negative = [F.col(p) < 0 for p in CORE_POPULATIONS]
    parts = missing + [bad_sex(F.col("sex")), bad_response(F.col("response"))] + negative
    out = F.lit(False)
    for p in parts:
        out = out | F.coalesce(p, F.lit(False))
    return out


def batch_quality(spark: SparkSession, data_dir: str, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per delivery batch: rows, copies, re-sends, late rows, invalid rows and arrival range.

    Rows are first reduced to one per (sample, received_at, batch) with their
    copy count and flags; the earliest arrival per sample comes from a window
    over those reduced rows (sample ids are nearly unique, so its partitions
    stay small); the per-batch totals are a final small aggregate.
    """
    sheet = cell_count(spark, data_dir)
    deliveries = sheet.groupBy("sample", "received_at", "batch").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(_is_late(days)).alias("_late"),
        F.count_if(row_is_invalid()).alias("_invalid"),
    )
    first = F.min("received_at").over(Window.partitionBy("sample"))
    marked = deliveries.withColumn("_resent", F.col("received_at") > first)
    return marked.groupBy("batch").agg(
        F.sum("_n").cast("long").alias("n_rows"),
        (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("n_copies"),
        F.sum(F.when(F.col("_resent"), F.col("_n")).otherwise(0)).cast("long").alias("n_resent"),
        F.sum("_late").cast("long").alias("n_late"),
        F.sum("_invalid").cast("long").alias("n_invalid"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
