"""A hand-made eight-sample study run through the jobs, plus loads that must be refused.

The study is made up for the test. It has mixed case, two baseline samples of
one subject, a null response, an all-zero sample, text-ordered ids, an
identical copy of one row and an earlier, superseded delivery of another.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cellcohort.operators.quality import study_violations
from cellcohort.plans import baseline, comparison, summary
from cellcohort.sources.wide_csv import read_csv_text, read_wide_csv, wide_csv_violations

HEADER = ("project,subject,condition,age,sex,treatment,response,sample,sample_type,"
          "time_from_treatment_start,b_cell,cd8_t_cell,cd4_t_cell,nk_cell,monocyte")
TINY = """p1,u1,melanoma,50,M,miraclib,yes,s01,PBMC,0,10,20,40,10,20
p1,u1,melanoma,50,M,miraclib,yes,s02,pbmc,0,30,40,70,20,40
p1,u1,melanoma,50,M,miraclib,yes,s03,PBMC,7,5,20,45,10,20
p1,u2,Melanoma,61,F,MIRACLIB,no,s04,PBMC,0,20,20,30,10,20
p2,u10,melanoma,47,M,miraclib,no,s06,PBMC,0,25,20,25,10,20
p2,u4,melanoma,39,F,miraclib,,s05,PBMC,0,1,127,128,128,128
p2,u4,melanoma,39,F,miraclib,,s07,other,0,20,20,20,20,20
p3,u5,healthy,30,F,untreated,,s08,PBMC,0,0,0,0,0,0"""

SCHEMA = (
    "sample string, project string, subject string, condition string, age long, sex string, "
    "treatment string, response string, sample_type string, time_from_treatment_start long, "
    "b_cell long, cd8_t_cell long, cd4_t_cell long, nk_cell long, monocyte long, batch long, "
    "collected_at timestamp, received_at timestamp, note string"
)
T0 = dt.datetime(2025, 3, 1, 12, 0)


def _rows(text: str = TINY):
    out = []
    cols = HEADER.split(",")
    for i, line in enumerate(text.splitlines()):
        rec = dict(zip(cols, line.split(",")))
        vals = {c: (None if v == "" else int(v) if c in ("age", "time_from_treatment_start", "b_cell",
                "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte") else v) for c, v in rec.items()}
        out.append((vals["sample"], vals["project"], vals["subject"], vals["condition"], vals["age"], vals["sex"],
                    vals["treatment"], vals["response"], vals["sample_type"], vals["time_from_treatment_start"],
                    vals["b_cell"], vals["cd8_t_cell"], vals["cd4_t_cell"], vals["nk_cell"], vals["monocyte"],
                    2, T0, T0 + dt.timedelta(days=3, minutes=i), None))
    return out


def _write(spark, folder, rows):
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(os.path.join(folder, "cell_count.parquet"))
    spark.createDataFrame([], "sample string, population string, count long, batch long").write.mode(
        "overwrite").parquet(os.path.join(folder, "panel_counts.parquet"))
    return folder


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory):
    rows = _rows()
    copy = rows[0]
    # An earlier delivery of s04 with other counts, replaced by the later one.
    stale = rows[3][:10] + (900, 900, 900, 900, 900, 1, T0, T0 + dt.timedelta(days=1), "first send")
    return _write(spark, str(tmp_path_factory.mktemp("tiny")), rows + [copy, stale])


def test_percentages(spark, tiny_dir):
    rows = {(r["sample"], r["population"]): r for r in summary.frequency_summary_report(spark, tiny_dir).collect()}
    assert len(rows) == 40
    assert rows[("s05", "b_cell")]["percentage"] == 0.195313
    assert rows[("s04", "b_cell")]["percentage"] == 20.0
    assert all(rows[("s08", p)]["percentage"] is None for p in ("b_cell", "monocyte", "nk_cell"))
    assert rows[("s08", "b_cell")]["total_count"] == 0


def test_comparison(spark, tiny_dir):
    got = {r["population"]: r for r in comparison.responder_comparison(spark, tiny_dir).collect()}
    b, cd4 = got["b_cell"], got["cd4_t_cell"]
    assert (b["n_responders"], b["n_non_responders"]) == (3, 2)
    assert (b["mean_percentage_responders"], b["median_percentage_responders"]) == (10.0, 10.0)
    assert (b["mean_percentage_non_responders"], b["median_percentage_non_responders"]) == (22.5, 22.5)
    assert b["mann_whitney_u"] == 0.0 and b["p_value"] == pytest.approx(0.2)
    assert (cd4["mean_percentage_responders"], cd4["mean_percentage_non_responders"]) == (40.0, 27.5)
    assert cd4["mann_whitney_u"] == 6.0 and cd4["p_value"] == pytest.approx(0.2)
    for p in ("cd8_t_cell", "nk_cell", "monocyte"):
        assert got[p]["mann_whitney_u"] == 3.0 and got[p]["p_value"] == 1.0
    assert not any(r["significant_p_lt_0_05"] for r in got.values())


def test_baseline_and_breakdowns(spark, tiny_dir):
    assert [r["sample"] for r in baseline.baseline_subset(spark, tiny_dir).collect()] == ["s01", "s02", "s04", "s06", "s05"]
    assert [tuple(r) for r in baseline.samples_by_project(spark, tiny_dir).collect()] == [("p1", 3), ("p2", 2)]
    assert [tuple(r) for r in baseline.subjects_by_response(spark, tiny_dir).collect()] == [("no", 2), ("yes", 1)]
    assert [tuple(r) for r in baseline.subjects_by_sex(spark, tiny_dir).collect()] == [("F", 2), ("M", 2)]
    metrics = {r["metric"]: r["value"] for r in baseline.subset_metrics(spark, tiny_dir).collect()}
    assert metrics == {"baseline_sample_count": "5", "average_b_cells_melanoma_males_responders_time0": "20.00"}
    report = baseline.baseline_report(spark, tiny_dir).first()
    assert report["baseline_sample_count"] == 5
    assert [tuple(x) for x in report["project_counts"]] == [("p1", 3), ("p2", 2)]


def _violations(spark, rows):
    return {(r["table_name"], r["rule"]) for r in study_violations(spark.createDataFrame(rows, SCHEMA)).collect()}


def _change(rows, sample, **values):
    cols = [c.split(" ")[0] for c in SCHEMA.split(", ")]
    out = []
    for r in rows:
        d = dict(zip(cols, r))
        if d["sample"] == sample:
            d.update(values)
        out.append(tuple(d[c] for c in cols))
    return out


def test_clean_study_has_no_violations(spark):
    assert _violations(spark, _rows()) == set()


@pytest.mark.parametrize(
    "change,expected",
    [
        (dict(sample="s04", age=None), ("subjects", "not_null")),
        (dict(sample="s04", sex="f"), ("subjects", "allowed_values")),
        (dict(sample="s04", response="No"), ("subjects", "allowed_values")),
        (dict(sample="s03", nk_cell=-1), ("cell_counts", "non_negative")),
        (dict(sample="s02", age=51), ("subjects", "primary_key")),
        (dict(sample="s02", monocyte=None), ("cell_counts", "not_null")),
    ],
)
def test_bad_load_is_reported(spark, change, expected):
    change = dict(change)
    sample = change.pop("sample")
    assert expected in _violations(spark, _change(_rows(), sample, **change))


def test_repeated_row_breaks_both_keys(spark):
    rows = _rows()
    found = _violations(spark, rows + [rows[0]])
    assert {("samples", "primary_key"), ("cell_counts", "composite_key")} <= found


def test_csv_sheet_binds_by_name_and_reads_missing_tokens(spark, tmp_path):
    cols = HEADER.split(",")
    order = list(reversed(cols)) + ["extra"]
    lines = [",".join(order)]
    for i, line in enumerate(TINY.splitlines()):
        d = dict(zip(cols, line.split(",")))
        if d["response"] == "":
            d["response"] = ["NA", "None", "null"][i % 3]
        lines.append(",".join([d[c] for c in reversed(cols)] + ["x"]))
    path = tmp_path / "sheet.csv"
    path.write_text("\n".join(lines) + "\n")
    sheet = read_wide_csv(spark, str(path))
    assert sheet.columns == cols
    rows = {r["sample"]: r for r in sheet.collect()}
    assert rows["s05"]["response"] is None and rows["s08"]["response"] is None
    assert rows["s05"]["cd8_t_cell"] == 127
    assert wide_csv_violations(read_csv_text(spark, str(path))).isEmpty()


def test_csv_sheet_with_bad_integer_or_missing_column(spark, tmp_path):
    bad = tmp_path / "bad.csv"
    bad.write_text(HEADER + "\n" + TINY.replace("s01,PBMC,0,10", "s01,PBMC,0,1.5") + "\n")
    found = {(r["column_name"], r["rule"]) for r in wide_csv_violations(read_csv_text(spark, str(bad))).collect()}
    assert found == {("b_cell", "not_integer")}
    short = tmp_path / "short.csv"
    short.write_text(HEADER.rsplit(",", 1)[0] + "\n" + "\n".join(l.rsplit(",", 1)[0] for l in TINY.splitlines()) + "\n")
    found = {(r["column_name"], r["rule"]) for r in wide_csv_violations(read_csv_text(spark, str(short))).collect()}
    assert found == {("monocyte", "missing_column")}
    with pytest.raises(ValueError):
        read_wide_csv(spark, str(short))
