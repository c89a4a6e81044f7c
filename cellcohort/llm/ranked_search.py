"""Ranked lexical search: the documents that score highest for each item of a query set.

Terms and documents span a grid whose cells hold what a term adds to a document's
score. A K2-treap keeps the grid as a quadtree without its empty parts, and each cell
knows the highest value below it. The rows of an item's terms are followed down
together over ever smaller ranges of documents, the most promising ranges first; a
range is left as soon as its highest possible score cannot enter the result.

Only terms of the query set have rows, so the grids stay small beside the texts. Each
task builds them for some thousand documents at a time and carries its best results on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcohort.llm.words import LETTERS_DIGITS, sliced, split_words
from cellcohort.sources.staging import staged

#: Distinct terms of items that are searched for in one pass over the documents.
TERMS_AT_ONCE = 1 << 19
DOCUMENTS_IN_GRID = 1 << 14
#: Ranges of documents that are halved together.
RANGES_AT_ONCE = 1 << 10

_BITS_SET = np.array([bin(b).count("1") for b in range(16)])


class Treap:
    """A grid of positive values as a quadtree whose cells store the maxima below them.

    ``height`` bounds the row numbers. Cells of all levels lie in one sequence, the root first. ``parts`` has a bit for
    each quarter that is not empty, ``first`` the place of the first such quarter.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int):
        self.depth = max(height - 1, int(columns.max()), 1).bit_length()
        codes = np.zeros(len(rows), dtype=np.int64)
        for bit in range(self.depth):
            codes |= (rows >> bit & 1) << (2 * bit + 1) | (columns >> bit & 1) << (2 * bit)
        order = np.argsort(codes)
        codes, values = codes[order], values[order]
        levels = [(values, np.zeros_like(values), np.zeros_like(values))]
        for _ in range(self.depth):
            starts = np.flatnonzero(np.diff(codes >> 2, prepend=-1))
            parts = np.bitwise_or.reduceat(1 << (codes & 3), starts)
            values, codes = np.maximum.reduceat(values, starts), codes[starts] >> 2
            levels.append((values, parts, starts))
        levels.reverse()
        ends = np.cumsum([len(v) for v, _, _ in levels])
        #: The last place stands for every empty cell.
        self.nothing = int(ends[-1])
        self.highest, self.parts = (np.append(np.concatenate([x[k] for x in levels]), 0) for k in (0, 1))
        self.first = np.append(np.concatenate([s + e for (_, _, s), e in zip(levels, ends)]), 0)

    def quarter(self, cells: np.ndarray, which: np.ndarray) -> np.ndarray:
        """The place of one quarter (0 to 3) of each cell."""
        parts = self.parts[cells]
        return np.where(parts >> which & 1, self.first[cells] + _BITS_SET[parts & ((1 << which) - 1)], self.nothing)

    def best(self, rows: np.ndarray, weights: np.ndarray, k: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and sums of the highest weighted sums over ``rows``, of ``bar`` at least.

        Has all columns that are among the ``k`` highest, ties included, and perhaps more.
        """
        columns, sums = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        level, start = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
        cells, bound = np.zeros((1, len(rows)), dtype=np.int64), np.full(1, np.iinfo(np.int64).max)
        while len(bound):
            now = np.zeros(len(bound), dtype=bool)
            now[np.argpartition(-bound, RANGES_AT_ONCE)[:RANGES_AT_ONCE] if len(bound) > RANGES_AT_ONCE else slice(None)] = True
            lower = rows >> (self.depth - 1 - level[now])[:, None] & 1
            halves = [self.quarter(cells[now], 2 * lower + half) for half in (0, 1)]
            new_cells = np.concatenate(halves)
            new_level = np.tile(level[now] + 1, 2)
            new_start = np.concatenate([2 * start[now], 2 * start[now] + 1])
            new_bound = self.highest[new_cells] @ weights

            done = (new_level == self.depth) & (new_bound >= bar)
            columns, sums = np.append(columns, new_start[done]), np.append(sums, new_bound[done])
            if len(sums) >= k:
                bar = max(bar, int(np.partition(sums, -k)[-k]))
                columns, sums = columns[sums >= bar], sums[sums >= bar]
            left, new = ~now & (bound >= bar), (new_level < self.depth) & (new_bound >= bar)
            level, start, bound = (np.concatenate([a[left], b[new]]) for a, b in ((level, new_level), (start, new_start), (bound, new_bound)))
            cells = np.concatenate([cells[left], new_cells[new]])
        return columns, sums


def count_terms(texts: pa.Array, terms: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text, and for each text and distinct term its row, term and count.

    With sorted ``terms``, only those are told apart, and a term is given by its place.
    """
    words = split_words(texts, LETTERS_DIGITS)
    row, own = np.repeat(np.arange(len(texts)), np.diff(words.first)), words.hashes.view(np.int64)
    if terms is not None:
        at = np.searchsorted(terms, own) % max(len(terms), 1)
        known = terms[at] == own if len(terms) else np.zeros(len(own), dtype=bool)
        row, own = row[known], at[known]
    order = np.lexsort((own, row))
    row, own = row[order], own[order]
    starts = np.flatnonzero((np.diff(row, prepend=-1) != 0) | np.append(True, own[1:] != own[:-1])[: len(own)])
    return np.diff(words.first), row[starts], own[starts], np.diff([*starts, len(own)])


def lists(row: np.ndarray, values: np.ndarray, rows: int) -> pa.ListArray:
    """Values sorted by row as one list for each row."""
    return pa.ListArray.from_arrays(np.searchsorted(row, np.arange(rows + 1)).astype(np.int32), pa.array(values))


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id", item_key: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` highest-scoring rows of ``docs`` for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased.
    A score grows with a term's rarity and its share of the document, in whole numbers;
    equal scores go by the smaller ``doc_id``, and only scores above 0 count. A null or
    empty text has no terms and takes no part. A document without id counts in the
    statistics but is never returned; repeated rows of ``docs`` are documents of their own.
    Items that repeat an id are one item with the first text in order; items without id
    take no part.
    """
    asked = items.where(F.col(item_key).isNotNull()).groupBy(F.col(item_key).alias("item")).agg(F.min(text).alias("text"))

    def item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            _, row, term, count = count_terms(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(row)), pa.array(term), pa.array(count)], names=["item", "term", "repeats"])

    schema = f"item {asked.schema['item'].dataType.simpleString()}, term long, repeats long"
    terms = staged(asked.select("item", "text").mapInArrow(item_terms, schema))
    passes = -(-terms.count() // TERMS_AT_ONCE) or 1
    found = None
    for turn in range(passes):
        own = terms.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == turn)
        best = search_once(docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")), own.toPandas(), schema, k)
        found = best if found is None else found.union(best)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_key), "rank", F.col("doc").alias(key), "score")


def search_once(docs: DataFrame, asked: pd.DataFrame, schema: str, k: int) -> DataFrame:
    """Each task's best documents for the items whose terms ``asked`` lists."""
    context = docs.sparkSession.sparkContext
    terms = np.unique(asked["term"].to_numpy(dtype=np.int64))
    known = context.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            n, row, term, tf = count_terms(batch.column("text"), known.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(n), lists(row, term.astype(np.int32), len(n)), lists(row, tf.astype(np.int32), len(n))], names=["doc", "n", "terms", "counts"]
            )

    counted = staged(docs.mapInArrow(count, "doc long, n long, terms array<int>, counts array<int>").where("n > 0"))
    n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
    held_by = np.zeros(len(terms), dtype=np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held_by[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held_by.tolist()], dtype=np.int64)

    asked = asked.assign(row=np.searchsorted(terms, asked["term"]))
    asked["weight"] = weight[asked["row"]] * asked["repeats"]
    wanted = [(item, own["row"].to_numpy(), own["weight"].to_numpy()) for item, own in asked[asked["weight"] > 0].groupby("item")]
    queries = context.broadcast(wanted)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))] * len(queries.value)
        for whole in batches:
            for at in range(0, len(whole), DOCUMENTS_IN_GRID):
                batch = whole.slice(at, DOCUMENTS_IN_GRID)
                own, tf = batch.column("terms").flatten().to_numpy(), batch.column("counts").flatten().to_numpy().astype(np.int64)
                if not len(own):
                    continue
                column = np.repeat(np.arange(len(batch)), batch.column("terms").value_lengths().to_numpy())
                length = 75 + 25 * batch.column("n").to_numpy() * n_docs // n_terms
                grid = Treap(own.astype(np.int64), column, 1_000_000_000 * tf // (1000 * tf + 12 * length[column]), len(known.value))
                ids = batch.column("doc").to_numpy()
                for i, (_, rows, weights) in enumerate(queries.value):
                    docs, scores = best[i]
                    columns, sums = grid.best(rows, weights, k, int(scores[-1]) if len(scores) == k else 1)
                    docs, scores = np.append(docs, ids[columns]), np.append(scores, sums)
                    first = np.lexsort((docs, -scores))[:k]
                    best[i] = docs[first], scores[first]
        items = [item for (item, _, _), (docs, _) in zip(queries.value, best) for _ in docs]
        if items:
            yield pa.RecordBatch.from_arrays([pa.array(items), *(pa.array(np.concatenate([b[x] for b in best])) for x in (0, 1))], names=["item", "doc", "score"])

    return counted.where("doc is not null").mapInArrow(search, schema.split(",")[0] + ", doc long, score long")
