"""The reduction of deliveries to current rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from cellcohort.operators.current import current_rows


def test_rows_move_once_and_later_deliveries_replace_chosen_ones(spark):
    rows = [("s1", 1, "a", 5), ("s1", 2, "b", None), ("s2", 1, "b", 3), ("s2", 3, "a", None), ("s2", 3, "a", None), ("s3", 1, None, 7), (None, 1, "a", 1)]
    sheet = spark.createDataFrame(rows, "sample string, received_at int, kind string, n int")
    chosen = current_rows(sheet, F.col("kind") == "a")
    assert [tuple(r) for r in chosen.collect()] == [("s2", 3, "a", None)]
    assert sorted(tuple(r) for r in current_rows(sheet).collect()) == [("s1", 2, "b", None), ("s2", 3, "a", None), ("s3", 1, None, 7)]
    plan = chosen._jdf.queryExecution().sparkPlan().toString() + chosen._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and chosen._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1
