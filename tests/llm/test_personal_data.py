"""Strict spans against a direct scan with Python's patterns, and how candidates are chosen. All data is made up."""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from cellcohort.llm.personal_data import KINDS, find_personal_data, running

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def valid(kind: str, match: str) -> bool:
    digits = [int(d) for d in re.sub("[^0-9]", "", match)]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def direct(text: str | None) -> list[tuple]:
    found = [(m.start(), k, m.end()) for k, kind in enumerate(KINDS) for m in re.finditer(PATTERNS[kind], text or "") if valid(kind, m[0])]
    return [(KINDS[k], start, end) for start, k, end in sorted(found)]


PARTS = ["a.b@c.de", "@x.y", "10.0.0.1", "300.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 123-4567", "+1.2", "é🙂", " ", "\n", "12", "-", ".", "call ", "x_y+z@w-v.co.uk", "0000000000000000"]


def test_strict_spans_equal_a_direct_scan(spark):
    rng = random.Random(8)
    texts = [None, "", *("".join(rng.choice(PARTS) for _ in range(rng.randrange(1, 25))) for _ in range(400))]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    for r in found:
        assert [tuple(x) for x in r["strict"]] == direct(texts[r["doc_id"]])
        assert set(r["strict"]) <= set(r["spans"]) and len(set(r["spans"])) == len(r["spans"])


def test_a_text_of_very_many_addresses(spark):
    text = " ".join(f"10.{i % 250}.{i % 7}.{i % 99}" for i in range(100_000))
    begun = time.monotonic()
    found = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert len(found["strict"]) == 100_000 and tuple(found["strict"][-1]) == direct(text)[-1]
    assert time.monotonic() - begun < 60


def test_candidates_need_examples_and_counterexamples(spark):
    texts = [f"please phone +49 (30) {i:03d}-4567 today" for i in range(100, 300)]
    texts += [f"card no 4111 1111 1111 1111 item {i}" for i in range(200)]
    texts += ["please phone (30) 555-45678 or (304) 555-4567 today", "we met [at] noon.today"]
    found = {r["doc_id"]: r for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found[401]["spans"] == []
    assert found[400]["strict"] == [] and [texts[400][x["start"] : x["end"]] for x in found[400]["spans"]] == ["(304) 555-4567"]


@pytest.mark.parametrize("n", [0, 1, 256, 257, 1000])
def test_running_values(spark, n):
    numbers = [(i * 37) % 101 for i in range(n)]
    row = spark.createDataFrame([(numbers,)], "x array<long>").select(running(F.col("x"), F.lit(0), lambda a, b: a + b).alias("sums"), running(F.col("x"), F.lit(5), F.greatest).alias("most")).first()
    assert row["sums"] == [sum(numbers[:i]) for i in range(n)] and row["most"] == [max([5, *numbers[:i]]) for i in range(n)]
