"""Language identification by rank-order profiles.

A language's profile is the ranked list of its most frequent short byte
sequences. A document gets the same kind of list, and the language whose ranks
are least out of place wins (Cavnar and Trenkle, 1994). Profiles count every
training document; only they, ``profile_size`` rows a language, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcohort.llm.words import LOWER, PIECE_BYTES, sliced

PROFILE_SIZE = 400
UNDETERMINED = "und"

#: Letters and bytes beyond ASCII stay; everything else ends a word.
_LETTERS = np.array([LOWER[b] if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint32)


def gram_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct one- to three-byte sequences of a text's words, as integers, and their counts."""
    grams, counts = [], []
    for at in range(0, max(len(text), 1), PIECE_BYTES):
        b = _LETTERS[np.frombuffer(text, dtype=np.uint8)[max(at - 2, 0) : at + PIECE_BYTES]]
        fresh = min(at, 2)  # bytes repeated from the piece before, for sequences that cross the cut
        b = np.concatenate([np.full(2 - fresh, 32, dtype=np.uint32), b])
        one, two, three = b[2:], b[1:-1] << 8 | b[2:], b[:-2] << 16 | b[1:-1] << 8 | b[2:]
        blank = b == 32
        kept = [one[~blank[2:]], two[~(blank[1:-1] & blank[2:])], three[~(blank[1:-1])]]
        g, n = np.unique(np.concatenate(kept), return_counts=True)
        grams.append(g)
        counts.append(n)
    if len(grams) == 1:
        return grams[0], counts[0]
    g, where = np.unique(np.concatenate(grams), return_inverse=True)
    return g, np.bincount(where, weights=np.concatenate(counts)).astype(np.int64)


def ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent sequences, most frequent first, ties to the smaller one."""
    order = np.sort((counts.astype(np.int64) << 24) | (0xFFFFFF - grams.astype(np.int64)))[::-1][:size]
    return 0xFFFFFF - (order & 0xFFFFFF)


def train_profiles(docs: DataFrame, text: str = "text", label: str = "lang", size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Each language's ranked sequences, counted over all rows with a text and a label."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", 8 * PIECE_BYTES):
            frame = batch.to_pandas()
            for lang, texts in frame.groupby("lang")["text"]:
                parts, held = [], 0
                for t in [*texts, None]:
                    if t is not None:
                        parts.append(t)
                        held += len(t)
                    if parts and (t is None or held >= PIECE_BYTES):
                        g, n = gram_counts("\n".join(parts).encode("utf-8", "replace"))
                        yield pa.RecordBatch.from_pydict({"lang": [lang] * len(g), "gram": g.astype(np.int64), "n": n.astype(np.int64)})
                        parts, held = [], 0

    rows = docs.select(F.col(text).alias("text"), F.col(label).cast("string").alias("lang")).where("text is not null and lang is not null")
    totals = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = totals.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for r in sorted(top.collect(), key=lambda r: (r["lang"], r["rank"])):
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return profiles


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], text: str = "text", size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (1: every rank in place, 0: nothing in common).

    A null text, one without any letter, or any text when no profile was learned
    gives ``und`` and 0. Equal distances go to the first language by name. Columns
    of these names that ``docs`` already has are replaced.
    """
    names = sorted(profiles)
    known = np.unique(np.array([g for p in profiles.values() for g in p], dtype=np.int64))
    ranks = np.full((len(known), len(names)), -1, dtype=np.int64)
    for k, name in enumerate(names):
        ranks[np.searchsorted(known, profiles[name]), k] = np.arange(len(profiles[name]))

    def place(t: str | None) -> tuple[str, float]:
        if t is None or not names or not any(map(str.isalpha, t)):
            return UNDETERMINED, 0.0
        own = ranked(*gram_counts(t.encode("utf-8", "replace")), size)
        if not len(own):
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        theirs = np.where((known[at] == own)[:, None], ranks[at], -1)
        apart = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return names[best], 1.0 - float(apart[best]) / (size * len(own))

    @F.arrow_udf("struct<lang:string,score:double>")
    def identified(texts: pa.Array) -> pa.Array:
        found = [place(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([x[k] for x in found], kind) for k, kind in enumerate((pa.string(), pa.float64()))], names=["lang", "score"])

    found = docs.withColumn("_language", identified(F.col(text)))
    return found.withColumns({"lang_pred": F.col("_language.lang"), "lang_score": F.col("_language.score")}).drop("_language")
