"""Neighbour search against exact distances, with vectors that take no part."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cellcohort.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>"


def test_recall_and_unusable_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(600, 16)).astype("float32")
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(700, None), (800, [0.0] * 16), (900, [float("nan")] * 16), (1000, [None] * 16), (None, [1.0] * 16)]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for q in range(0, 600, 100):
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        apart = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(axis=1))
        nearest = [i for i in np.argsort(apart) if i != q][:10]
        hits += len(set(nearest) & {r["vec_id"] for r in own})
        assert np.allclose([r["score"] for r in own], [apart[r["vec_id"]] for r in own], rtol=1e-12)
    assert hits >= 54 and {r["query_id"] for r in found} == set(range(0, 600, 100))


def test_few_vectors_are_all_found(spark):
    some = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [3.0, 0.0])], SCHEMA)
    found = nearest_neighbours(some, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(1, 0.0), (2, 2.0)]
    assert nearest_neighbours(some.where("false"), F.lit(True)).count() == 0


def test_vectors_of_every_length_are_searched(spark):
    rows = [(i, [float(i), 1.0]) for i in range(5)] + [(10, [1.0, 2.0, 3.0]), (11, [1.0, 2.0, 5.0])]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id").isin(0, 10), k=2).collect()
    assert {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found} == {(0, 1, 1, 1.0), (0, 2, 2, 2.0), (10, 1, 11, 2.0)}
