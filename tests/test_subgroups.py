"""Rank tests of all subgroups at once against one test for each."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cellcohort.operators import subgroups
from cellcohort.operators.compare import compare_groups


@pytest.mark.parametrize("buckets", [1, 4, 64])
def test_every_subgroup_equals_its_own_test(spark, monkeypatch, buckets):
    monkeypatch.setattr(subgroups, "BUCKETS", buckets)
    pick = lambda n, *values: F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(F.xxhash64("id", F.lit(n)), F.lit(len(values))) + 1).cast("int"))
    rows = spark.range(400).select(
        pick(1, "x", "y", None).alias("k"), pick(2, "M", "F", None).alias("sex"), pick(3, 0, 7, None).cast("long").alias("time"),
        pick(4, "yes", "no", "other").alias("arm"), (F.pmod(F.xxhash64("id"), F.lit(60)) / 4).alias("v"),
    )
    found = subgroups.compare_subgroups(rows, ["k"], ["sex", "time"], "arm", "v").toPandas()
    columns = ["k", "sex", "time", "n1", "n2", "u", "p_value"]
    expected = []
    for parts in ([], ["sex"], ["time"], ["sex", "time"]):
        own = rows
        for part in parts:
            own = own.where(F.col(part).isNotNull())
        tests = compare_groups(own, ["k", *parts], "arm", "v").where("n1 > 0 and n2 > 0").toPandas()
        expected.append(tests.reindex(columns=columns))
    ordered = lambda df: df[columns].astype({"k": object, "sex": object, "time": float}).fillna({"k": "-", "sex": "-", "time": -1}).sort_values(columns[:3]).reset_index(drop=True)
    pd.testing.assert_frame_equal(ordered(found), pd.concat([ordered(e) for e in expected]).sort_values(columns[:3]).reset_index(drop=True), rtol=1e-12)
