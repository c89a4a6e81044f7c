"""Properties of the jobs on the delivered tables, and the shape of their physical plans."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cellcohort.operators.composition import unpivot_counts
from cellcohort.plans import comparison, summary
from cellcohort.study import CORE_POPULATIONS
from compare import diff_rows


def test_shares_of_a_sample_sum_to_100(spark, sf001):
    rows = summary.frequency_summary_report(spark, sf001).where(F.col("percentage").isNotNull())
    sums = rows.groupBy("sample").agg(F.sum("percentage").alias("s"), F.count("percentage").alias("n"),
                                      F.max("total_count").alias("t"))
    counted = sums.where(F.col("n") == 5).collect()
    assert counted
    # Negative counts are rare in the data; a sample holding one still sums to 100 before rounding.
    assert all(abs(r["s"] - 100.0) <= 3e-6 for r in counted)


def test_pivot_undoes_unpivot(spark, sf001):
    sheet = spark.read.parquet(f"{sf001}/cell_count.parquet").select("sample", "received_at", *CORE_POPULATIONS)
    long = unpivot_counts(sheet, ["sample", "received_at"])
    back = long.groupBy("sample", "received_at").pivot("population", list(CORE_POPULATIONS)).agg(F.first("count"))
    assert diff_rows(back.select(*sheet.columns).collect(), sheet.distinct().collect()) == []


@pytest.mark.parametrize("job", [comparison.responder_comparison, comparison.box_summary, comparison.arm_medians])
def test_results_do_not_depend_on_partitioning(spark, sf001, job):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = job(spark, sf001).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        many = job(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert diff_rows(few, many, tol=1e-12) == []


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_shares_need_no_window_and_no_python(spark, sf001):
    plan = _plan(summary.frequency_summary_report(spark, sf001))
    assert "Window" not in plan
    assert "Python" not in plan


def test_rank_windows_are_never_partitioned_by_population_alone(spark, sf001):
    plan = comparison.responder_comparison(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    windows = [line for line in plan.splitlines() if line.strip().lstrip("+-: ").startswith("Window [")]
    assert windows
    per_row = defaultdict(list)
    for w in windows:
        per_row["bucket" in w].append(w)
    # Windows over sample-level rows always include the bucket; the others run on bucket totals.
    assert per_row[True]
    assert all("_bt_" in w or "_bucket" in w for w in windows)
