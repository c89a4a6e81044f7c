"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cellcohort.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows: list[tuple], every: int) -> list[tuple]:
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    whole = np.floor(256 * np.array([r[1] for r in rows], dtype=np.float32).astype(float)).astype(np.int64)
    out = []
    for at in np.flatnonzero(ids % every == 0):
        scores = whole @ whole[at]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[at] and i != at][:5]:
            fits = [i for i in order if labels[i] != labels[at] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out += [(ids[at], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(fits[:3], 1)]
    return sorted(out)


def test_equals_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 24))
    rows = [(i, (centres[i % 6] + rng.normal(size=24)).round(2).tolist(), int(rng.integers(0, 4))) for i in range(700)]
    rows += [(700 + i, rows[i][1], rows[i + 1][2]) for i in range(40)]
    odd = [(800, None, 1), (850, [None] * 24, 1), (900, [float("nan")] * 24, 2), (950, rows[0][1], None), (None, rows[0][1], 1)]
    found = mine_hard_negatives(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 10)


def test_repeated_rows_other_lengths_and_columns(spark):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.8, 0.0], 2), (3, [0.8], 2), (4, [], 2)]
    vectors = spark.createDataFrame(rows, SCHEMA).withColumn("rank", F.lit(9)).withColumn("id", F.lit(9))
    found = mine_hard_negatives(vectors, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 256 * 204)]


def test_an_empty_table_has_none(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
