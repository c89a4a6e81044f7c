"""Nearest neighbours by counting hash collisions, with windows centred on each query.

Vectors are projected on random lines and each line's values are kept sorted. A
query looks at the vectors within a window around its own value on every line;
those met on enough lines are measured exactly. While too few are near enough, the
windows widen (virtual rehashing: Huang et al., 2015), up to every vector.

Vectors are indexed in blocks of bounded size and queries travel in blocks too, so
a task never holds more than one block of each. Every vector is indexed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellcohort.sources.staging import staged

LINES = 48
#: Share of the lines on which a vector must collide with a query to be measured.
THRESHOLD = 0.6
#: Each round widens the windows by this factor.
WIDENING = 1.4
VECTORS_IN_BLOCK, QUERIES_IN_BLOCK = 16_384, 2_048


def usable(vector: str) -> Column:
    """Whether a vector is there, has only finite components and is not all zeros."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return v.isNotNull() & finite & F.exists(v, lambda x: x != 0)


class CollisionIndex:
    """One block of vectors with the sorted values of its random projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lines: int = LINES, seed: int = 11):
        self.ids, self.vectors = ids, vectors
        self.directions = np.random.default_rng(seed).normal(size=(vectors.shape[1], lines))
        values = vectors @ self.directions
        self.order = np.argsort(values, axis=0, kind="stable").T
        self.values = np.take_along_axis(values.T, self.order, axis=1)
        self.needed = int(np.ceil(THRESHOLD * lines))

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest vectors found, other than the one with id ``own``.

        A vector at distance ``r`` lies within ``r`` of the query on most lines, so
        the search ends once ``k`` measured vectors are nearer than the windows are wide.
        """
        at = query @ self.directions
        middle = np.array([np.searchsorted(v, x) for v, x in zip(self.values, at)])
        starts = []
        for v, m, x in zip(self.values, middle, at):
            around = np.sort(np.abs(v[max(m - k - 1, 0) : m + k + 1] - x))
            starts.append(around[min(k, len(around) - 1)])
        half, measured = max(float(np.median(starts)), 1e-9), np.full(len(self.ids), np.nan)
        while True:
            spans = [order[np.searchsorted(v, x - half) : np.searchsorted(v, x + half, "right")] for order, v, x in zip(self.order, self.values, at)]
            met = np.bincount(np.concatenate(spans), minlength=len(self.ids)) >= self.needed
            fresh = np.flatnonzero(met & np.isnan(measured))
            measured[fresh] = np.sqrt(((self.vectors[fresh] - query) ** 2).sum(axis=1))
            found = np.flatnonzero(~np.isnan(measured) & (self.ids != own))
            everything = min(map(len, spans)) == len(self.ids)
            if everything or np.count_nonzero(measured[found] <= half) >= k:
                best = found[np.lexsort((self.ids[found], measured[found]))][:k]
                return self.ids[best], measured[best]
            half *= WIDENING


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for every row of ``vectors`` that ``queries`` selects.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance
    in double precision; equal distances go by the smaller id. A query is never its own
    neighbour. Vectors that are null, all zeros or hold a null or non-finite component
    take no part, nor do rows without an id. Vectors are compared with those of their own
    length, as there is no distance to others; with fewer than ``k`` of these, all are
    returned. A repeated id is searched once, with its first vector in order.
    """
    rows = vectors.where(usable(vector)).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), queries.alias("asked"))
    rows = rows.where("id is not null").groupBy("id").agg(F.min("v").alias("v"), F.max("asked").alias("asked"))
    rows = staged(rows.withColumn("size", F.size("v")))
    blocks_of = lambda n, most: F.greatest(F.ceil(n / most), F.lit(1)).cast("int")
    sizes = rows.groupBy("size").agg(
        blocks_of(F.count(F.lit(1)), VECTORS_IN_BLOCK).alias("blocks"), blocks_of(F.count_if("asked"), QUERIES_IN_BLOCK).alias("parts")
    )
    rows = rows.join(sizes, "size")

    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    dealt = lambda count, *salt: F.pmod(F.xxhash64("id", *salt), F.col(count)).cast("int")
    indexed = rows.select("size", "id", "v", dealt("blocks").alias("block"), each("parts").alias("part"))
    asking = rows.where("asked").select(*[F.col(c).alias(c) for c in ("size", "id", "v")], each("blocks").alias("block"), dealt("parts", F.lit(1)).alias("part"))

    def search(block: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(wanted):
            index = CollisionIndex(block["id"].to_numpy(), np.stack(block["v"].to_list()))
            for own, query in zip(wanted["id"], wanted["v"]):
                ids, distances = index.search(own, np.asarray(query), k)
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids, "score": distances}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["size", "block", "part"]
    found = indexed.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
