"""Hard negatives for training embeddings: rows of other labels that score just below an anchor's positives.

Vectors are cut into segments, and each segment is summarised by its mean and its
deviation. The product of two means, plus or minus the product of the deviations,
bounds a segment's part of the inner product. Rows that these bounds cannot settle
are looked at again in shorter segments, and what is left is scored exactly.

Rows and anchors travel in blocks of bounded size. Every anchor meets every row, so
exact results cost work in proportion to anchors times rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellcohort.sources.staging import staged

#: Segments of a vector, from the coarsest summary to the finest.
SEGMENTS = (1, 4, 16)
ROWS_IN_BLOCK, ANCHORS_IN_BLOCK = 1 << 16, 1 << 13
#: Blocks of rows even where fewer would hold them, so that small tables are shared out too.
LEAST_BLOCKS = 12


class SegmentSummaries:
    """Vectors with the means and deviations of their segments at every level.

    Both are scaled by the root of the segment's length, so that plain products add up.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        exact = vectors.astype(np.float64)
        self.levels = []
        for count in SEGMENTS:
            if count <= vectors.shape[1]:
                edges = [part[0] for part in np.array_split(np.arange(vectors.shape[1]), count)]
                lengths = np.diff([*edges, vectors.shape[1]])
                means = np.add.reduceat(exact, edges, axis=1) / np.sqrt(lengths)
                squares = np.add.reduceat(exact**2, edges, axis=1)
                self.levels.append((means, np.sqrt(np.maximum(squares - means**2, 0))))
        self.slack = 1e-9 * np.sqrt((exact**2).sum(axis=1))

    def scores(self, of: SegmentSummaries, own: int, rows: np.ndarray, open_to: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` that ``open_to(lower, upper)`` never excludes, with their exact scores.

        Scores are inner products with vector ``own`` of the summaries ``of``.
        """
        for (means, spreads), (mean, spread) in zip(self.levels, of.levels):
            middle = means[rows] @ mean[own]
            room = spreads[rows] @ spread[own] + self.slack[rows] * (1 + 1e9 * of.slack[own]) + 1e-3
            rows = rows[open_to(middle - room, middle + room)]
        return rows, self.vectors[rows] @ of.vectors[own]


def among_best(k: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Whether a row can still be one of the ``k`` highest."""
    return lambda lower, upper: upper >= (np.partition(lower, -k)[-k] if len(lower) > k else -np.inf)


def among_best_within(ranges: np.ndarray, k: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Whether a row can still be one of the ``k`` highest inside any of the ``ranges`` (lowest, highest)."""

    def open_to(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        kept = np.zeros(len(lower), dtype=bool)
        for least, most in ranges:
            inside = lower[(lower >= least) & (upper <= most)]
            bar = np.partition(inside, -k)[-k] if len(inside) >= k else least
            kept |= (upper >= bar) & (lower <= most)
        return kept

    return open_to


def highest(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """For every row that ``anchors`` selects and each of its positives, the best rows of other labels.

    Components are taken as whole ``scale``-ths, rounded down, and scores are inner
    products. Positives are the highest rows of the anchor's label; negatives are the
    highest ones whose score is within ``percent`` of the positive's. Ties go by the
    smaller id. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``; a positive without negatives has no row.

    Rows without id, label or vector, or with a null or non-finite component, take no
    part. A repeated id counts once, with its first label and vector in order. Vectors
    of different lengths never meet. An empty table gives no rows.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    rows = rows.select(F.col(key).cast("long").alias("id"), F.struct(F.col(label).alias("label"), whole.alias("v")).alias("own"), anchors.alias("asked"))
    rows = staged(rows.groupBy("id").agg(F.min("own").alias("own"), F.max("asked").alias("asked")).select("id", "own.label", "own.v", "asked"))
    n, asked = rows.agg(F.count(F.lit(1)), F.count_if("asked")).first()
    blocks, anchor_blocks = max(-(-n // ROWS_IN_BLOCK), LEAST_BLOCKS), -(-asked // ANCHORS_IN_BLOCK) or 1

    keys = ["size", "block", "part"]
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    place = lambda count, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(count)).cast("int")
    everyone = rows.select("id", "label", "v", F.size("v").alias("size"), place(blocks, 0).alias("block"), each(anchor_blocks).alias("part"))
    asking = rows.where("asked").select("id", "label", "v", F.size("v").alias("size"), place(anchor_blocks, 1).alias("part"))

    def find_positives(block: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(wanted):
            ids, summaries, of = block["id"].to_numpy(), SegmentSummaries(np.stack(block["v"])), SegmentSummaries(np.stack(wanted["v"]))
            alike = block.groupby("label").indices
            for own, (anchor, name) in enumerate(zip(wanted["id"], wanted["label"])):
                at = alike.get(name, np.zeros(0, dtype=np.int64))
                at, scores = summaries.scores(of, own, at[ids[at] != anchor], among_best(positives))
                best = highest(ids[at], scores, positives)
                found.append(pd.DataFrame({"anchor_id": anchor, "positive_id": ids[at][best], "positive_score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": []})

    schema = "anchor_id long, positive_id long, positive_score long"
    near = everyone.groupBy(*keys).cogroup(asking.withColumn("block", each(blocks)).groupBy(*keys)).applyInPandas(find_positives, schema)
    near = first_of(near, ["anchor_id"], "positive_score", "positive_id", positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("positive_id").alias("near_ids"), F.collect_list("positive_score").alias("near_scores"))
    asking = staged(asking.join(near, "id"))

    def find_negatives(block: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(wanted):
            ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
            summaries, of = SegmentSummaries(np.stack(block["v"])), SegmentSummaries(np.stack(wanted["v"]))
            for own, (anchor, name, near_ids, near_scores) in enumerate(zip(wanted["id"], wanted["label"], wanted["near_ids"], wanted["near_scores"])):
                ranges = np.outer(near_scores, percent) / 100 + (-1e-3, 1e-3)
                at, scores = summaries.scores(of, own, np.flatnonzero(labels != name), among_best_within(ranges, negatives))
                for positive, score in zip(near_ids, near_scores):
                    fits = np.flatnonzero((percent[0] * score <= 100 * scores) & (100 * scores <= percent[1] * score))
                    best = fits[highest(ids[at][fits], scores[fits], negatives)]
                    found.append(pd.DataFrame({"anchor_id": anchor, "positive_id": positive, "positive_score": score, "negative_id": ids[at][best], "negative_score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": [], "negative_id": [], "negative_score": []})

    schema += ", negative_id long, negative_score long"
    hard = everyone.groupBy(*keys).cogroup(asking.withColumn("block", each(blocks)).groupBy(*keys)).applyInPandas(find_negatives, schema)
    hard = first_of(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def first_of(found: DataFrame, group: list[str], score: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows of highest ``score`` in each group with their ``rank``, ties by the smaller ``key``."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), key)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
