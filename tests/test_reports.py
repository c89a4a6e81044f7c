"""The analysis run: eight reports written, counted, reloaded with their types, and rewritten on rerun."""

from __future__ import annotations

import os

import pytest

from cellcohort.plans import pipeline
from compare import diff_rows


def test_run_writes_reports_that_agree_with_the_queries(spark, sf0001, tmp_path):
    out = str(tmp_path / "reports")
    first = {r["report"]: r["n_rows"] for r in pipeline.run_analysis(spark, sf0001, out).collect()}
    frames = pipeline.build_reports(spark, sf0001)
    assert list(first) == list(frames)
    for name, df in frames.items():
        assert first[name] == df.count(), name
    second = {r["report"]: r["n_rows"] for r in pipeline.run_analysis(spark, sf0001, out).collect()}
    assert second == first

    reloaded = pipeline.read_reports(spark, out)
    for name, df in reloaded.items():
        assert diff_rows(df.collect(), frames[name].collect(), ordered=True, tol=1e-12) == [], name
    box = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(os.path.join(out, "box_summary"))
    assert {r["label"] for r in box.collect()} == {r["label"] for r in frames["box_summary"].collect()}


def test_missing_report_stops_the_reader(spark, sf0001, tmp_path):
    out = str(tmp_path / "partial")
    pipeline.run_analysis(spark, sf0001, out)
    os.rename(os.path.join(out, "statistical_comparison"), os.path.join(out, "moved"))
    with pytest.raises(FileNotFoundError, match="statistical_comparison"):
        pipeline.read_reports(spark, out)
