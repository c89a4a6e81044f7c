"""Benchmark passages in documents, by a prefix-filtered join of word windows.

An item is cut into windows of ten consecutive words. A document can only contain a
window if it has the window's rarest word, so words are ordered by how often the
documents use them and only that one word of each window is joined (for whole
containment, the necessary prefix of a set is its first element). The word's place
bounds where the window would start; starts that leave the document are dropped and
the rest are compared word by word.

Everything is DataFrame functions. Windows are broadcast in blocks of bounded size,
so a benchmark of any size works without moving the documents' words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcohort.sources.staging import staged

WINDOW = 10
#: Windows that are broadcast at once.
WINDOWS_IN_BLOCK = 100_000

#: ASCII characters that are neither lower-case letters nor digits.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """Words of a text after lower-casing A-Z; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, _BETWEEN_WORDS), "")


def item_windows(items: DataFrame, key: str, text: str, window: int) -> DataFrame:
    """Distinct windows (``words``) with the ids (``items``, as text) of the items that hold them."""
    rows = items.select(F.col(key).cast("string").alias("item"), text_words(F.col(text)).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    cut = rows.select("item", "all", F.explode(starts).alias("start")).select("item", F.slice("all", F.col("start"), window).alias("words"))
    return cut.groupBy("words").agg(F.collect_set("item").alias("items"))


def find_contamination(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text", window: int = WINDOW
) -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_words``, ``hit_words`` and ``items``.

    ``hit_words`` are the positions (from 0) of words inside any occurrence of an
    item's window; an item of fewer words than ``window`` is one window. ``items``
    lists the ids, sorted as text, of items with an occurring window. Null or blank
    texts have no words and no hits, and items without words never occur. Repeated
    rows each get their own result; an item without an id marks words but is not listed.
    """
    rows = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("mark"), text_words(F.col(text)).alias("all"))
    rows = staged(rows)
    windows = staged(item_windows(items, item_key, item_text, window))
    blocks = -(-windows.count() // WINDOWS_IN_BLOCK) or 1

    found = None
    for block in range(blocks):
        own = windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block)
        hits = window_places(rows, own)
        found = hits if found is None else found.union(hits)

    places = F.flatten(F.transform(F.collect_set(F.struct("start", "size")), lambda x: F.sequence(x["start"], x["start"] + x["size"] - 1)))
    hit = found.groupBy("id", "mark").agg(
        F.array_sort(F.array_distinct(places)).alias("hit_words"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )
    sizes = rows.select("id", "mark", F.size("all").cast("long").alias("n_words")).alias("a")
    same = F.col("a.id").eqNullSafe(F.col("b.id")) & (F.col("a.mark") == F.col("b.mark"))
    return sizes.join(hit.alias("b"), same, "left").select(
        F.col("a.id").alias(key),
        "n_words",
        F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def window_places(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """Every occurrence of ``windows`` in ``rows``: ``id``, ``mark``, ``start``, ``size`` and ``items``."""
    used = windows.select(F.explode("words").alias("word")).distinct()
    counts = rows.select(F.explode("all").alias("word")).join(F.broadcast(used), "word").groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    each = windows.select("words", "items", F.posexplode("words").alias("offset", "word"))
    rarest = each.join(counts, "word", "left").groupBy("words").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset")).alias("first"), F.first("items").alias("items")
    )
    index = staged(rarest.where("first.n > 0").select(F.col("first.word").alias("word"), F.col("first.offset").alias("offset"), "words", "items"))

    at = rows.select("id", "mark", "all", F.posexplode("all").alias("place", "word"))
    start, size = F.col("place") - F.col("offset"), F.size("words")
    met = at.join(F.broadcast(index), "word").where((start >= 0) & (start + size <= F.size("all")))
    met = met.where(F.slice("all", F.when(start >= 0, start).otherwise(0) + 1, size) == F.col("words"))
    return met.select("id", "mark", start.alias("start"), size.alias("size"), "items")
