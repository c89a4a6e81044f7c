"""Ranked search against direct scoring of every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from cellcohort.llm.ranked_search import Treap, search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = {i: Counter(terms_of(text)) for i, text in docs}
    counts = {i: c for i, c in counts.items() if c}
    total, held_by = sum(c.total() for c in counts.values()), Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, own in counts.items():
            m = 75 + 25 * own.total() * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held_by[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * m)) for t in terms_of(text))
            scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1) if score < 0]
    return sorted(out)


def test_best_documents_equal_direct_scores(spark):
    rng = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["Ünder", "naïve", "X9"]
    odds = 1 / np.arange(1, len(vocabulary) + 1)
    text = lambda n: " ".join(rng.choice(vocabulary, size=n, p=odds / odds.sum()))
    docs = [(i, text(int(rng.integers(1, 80)))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "?!"), (403, text(30_000)), (404, docs[7][1]), (405, docs[7][1].upper())]
    items = [(i, text(int(rng.integers(1, 40)))) for i in range(12)] + [(12, None), (13, "nowhere"), (14, "w1 w1 w50, ÜNDER-x9")]
    found = search_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(docs, items, 7)


def test_without_documents_or_items_nothing_is_found(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0


def test_other_columns_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b", 5, 0), (1, "a b", 5, 0), (None, "a", 5, 0), (2, "c", 5, 0)], "doc_id long, text string, score int, n int")
    items = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (None, "a", 1)], "item_id long, text string, rank int")
    assert [(r.item_id, r.rank, r.doc_id) for r in search_documents(docs, items).collect()] == [(1, 1, 1), (1, 2, 1)]


def test_treap_finds_the_highest_sums():
    rng = np.random.default_rng(5)
    grid = rng.integers(1, 50, size=(37, 5000)) * (rng.random((37, 5000)) < 0.2)
    rows, columns = np.nonzero(grid)
    treap = Treap(rows, columns, grid[rows, columns], 37)
    wanted, weights = np.array([0, 3, 17, 36]), np.array([2, 5, 1, 9])
    sums = weights @ grid[wanted]
    found, scores = treap.best(wanted, weights, 10, 1)
    assert sorted(found) == np.flatnonzero(sums >= np.sort(sums)[-10]).tolist()
    assert (sums[found] == scores).all()
