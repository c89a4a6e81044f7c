"""Exact box-plot numbers: quartiles, whiskers and outliers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellcohort.operators.boxplot import box_outliers, box_statistics

CASES = {
    "spread": (list(range(1, 9)) + [100], (3.0, 5.0, 7.0), (1.0, 8.0), [100.0]),
    "fence": ([1, 2, 3, 4, 7], (2.0, 3.0, 4.0), (1.0, 7.0), []),
    "held": ([0, 0, 0, 100], (0.0, 0.0, 25.0), (0.0, 25.0), [100.0]),
}


@pytest.fixture(scope="module")
def values(spark):
    rows = [(g, float(v)) for g, (vals, *_) in CASES.items() for v in vals]
    rows.append(("spread", None))
    return spark.createDataFrame(rows, "g string, v double")


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_box_statistics(values, buckets):
    got = {r["g"]: r for r in box_statistics(values, ["g"], "v", buckets=buckets).collect()}
    for g, (vals, quartiles, whiskers, outliers) in CASES.items():
        r = got[g]
        assert r["n"] == len(vals)
        assert (r["q1"], r["median"], r["q3"]) == quartiles
        assert (r["whisker_low"], r["whisker_high"]) == whiskers
        assert r["n_outliers"] == len(outliers)


def test_outlier_rows(values):
    got = box_outliers(values, ["g"], "v").groupBy("g").agg(F.sort_array(F.collect_list("v")).alias("v")).collect()
    assert {r["g"]: list(r["v"]) for r in got} == {g: o for g, (*_, o) in CASES.items() if o}


def test_quartiles_match_percentile(spark):
    rows = [(i % 3, float((i * 37) % 101)) for i in range(300)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r["g"]: r for r in box_statistics(df, ["g"], "v", buckets=5).collect()}
    want = df.groupBy("g").agg(F.percentile("v", [0.25, 0.5, 0.75]).alias("q")).collect()
    for r in want:
        assert [got[r["g"]]["q1"], got[r["g"]]["median"], got[r["g"]]["q3"]] == pytest.approx(list(r["q"]))
