"""The analysis run: build every report from the current study data and save it.

The reports share their inputs: the responder cohort feeds the comparison and
the box numbers, and the baseline subset feeds its breakdowns and metrics.
Both are persisted for the run (spilling to disk if needed; a lost block is
recomputed from the tables) and released at the end. Each report is written
as header CSV replacing its earlier version, so a rerun after a stop rewrites
the same reports.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from cellcohort.sources.staging import short_lived
from cellcohort.sources.store import read_report, report_rows, write_report
from cellcohort.sources.tables import shared_dir

REPORTS: tuple[str, ...] = (
    "summary",
    "statistical_comparison",
    "box_summary",
    "melanoma_miraclib_pbmc_baseline",
    "baseline_project_counts",
    "baseline_response_counts",
    "baseline_sex_counts",
    "subset_analysis_summary",
)


def reports_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """The report folder: the given one, else one under shared checkpoint storage."""
    return out_dir or shared_dir(spark, "cellcohort", "reports")


def build_reports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The eight report frames, lazily, in report order."""
    from cellcohort.plans import baseline, comparison, summary

    return {
        "summary": summary.frequency_summary_report(spark, data_dir),
        "statistical_comparison": comparison.responder_comparison(spark, data_dir),
        "box_summary": comparison.box_summary(spark, data_dir),
        "melanoma_miraclib_pbmc_baseline": baseline.baseline_subset(spark, data_dir),
        "baseline_project_counts": baseline.samples_by_project(spark, data_dir),
        "baseline_response_counts": baseline.subjects_by_response(spark, data_dir),
        "baseline_sex_counts": baseline.subjects_by_sex(spark, data_dir),
        "subset_analysis_summary": baseline.subset_metrics(spark, data_dir),
    }


def run_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every report under ``out_dir``; returns one row per report with its row count."""
    from cellcohort.plans import baseline, summary

    target = reports_dir(spark, out_dir)
    shared = [summary.responder_cohort_rows(spark, data_dir), baseline.baseline_rows(spark, data_dir)]
    for df in shared:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = []
        with short_lived(spark):
            for name, df in build_reports(spark, data_dir).items():
                path = os.path.join(target, name)
                write_report(df, path)
                counts.append((name, report_rows(spark, path)))
    finally:
        for df in shared:
            df.unpersist()
    return spark.createDataFrame(counts, "report string, n_rows long")


def _schema(spec: str) -> StructType:
    kinds = {"string": StringType(), "long": LongType(), "double": DoubleType(), "boolean": BooleanType()}
    fields = [f.split(":") for f in spec.split(",")]
    return StructType([StructField(n.strip(), kinds[t.strip()]) for n, t in fields])


# Schemas of the reports a reader reloads.
REPORT_SCHEMAS: dict[str, StructType] = {
    "summary": _schema(
        "sample:string,total_count:long,population:string,count:long,percentage:double,project:string,"
        "subject:string,condition:string,treatment:string,response:string,sex:string,sample_type:string,"
        "time_from_treatment_start:long"
    ),
    "statistical_comparison": _schema(
        "population:string,n_responders:long,n_non_responders:long,mean_percentage_responders:double,"
        "mean_percentage_non_responders:double,median_percentage_responders:double,"
        "median_percentage_non_responders:double,mann_whitney_u:double,p_value:double,significant_p_lt_0_05:boolean"
    ),
    "melanoma_miraclib_pbmc_baseline": _schema(
        "project:string,subject:string,response:string,sex:string,sample:string,b_cell:long"
    ),
}


def read_reports(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """Reload the summary, comparison and baseline reports with their types.

    Raises ``FileNotFoundError`` naming the first missing report, before any
    report is used.
    """
    return {name: read_report(spark, os.path.join(out_dir, name), schema) for name, schema in REPORT_SCHEMAS.items()}


def reloaded_report_sizes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows and typed-null counts of each reloaded report, as one row per report."""
    frames = read_reports(spark, out_dir)
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("report"), F.col("n_rows").cast("long"))
        for name, df in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
