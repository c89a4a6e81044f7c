"""Licence scans with a positional index of rare licence words.

Whole licence texts are indexed by their rarest words, those in the fewest documents
of the corpus. Each such word in a document proposes where a licence text would start
by its place in that text; several different words must propose the same start. The
licence is then named if its mandatory key phrase stands where that start puts it.

Short notices, like "under the MIT license", are their own key phrase. They are looked
up by their rarest words in the same way, and then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcohort.llm.licence_texts import LICENCE_TEXTS
from cellcohort.llm.words import LETTERS_DIGITS, Words, split_words

#: Label and key phrase of common licence notices, as lower-case words.
KEY_PHRASES = (
    ("mit", "under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("apache-2", "apache license version 2"),
    ("apache-2", "www apache org licenses license 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("gpl", "gnu general public license"),
    ("lgpl", "gnu lesser general public license"),
    ("mpl-2", "mozilla public license version 2 0"),
    ("cc-by", "creative commons attribution 4 0 international"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc0", "cc0 1 0 universal"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
)

#: Rare words of a phrase that must propose the same start before the phrase is compared.
ANCHORS = 2
#: One in so many of a licence text's different words is indexed, the rarest first.
INDEXED = 3
#: Different indexed words that must propose the same start of a licence text.
AGREEING = 3
#: Words by which a key phrase may stand off its place, as copies are edited.
LEEWAY = 12


def phrase_hashes(phrases: Sequence[str]) -> list[np.ndarray]:
    words = split_words(pa.array(list(phrases), pa.large_string()), LETTERS_DIGITS)
    return [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]


def as_arrow(texts: pd.Series) -> pa.Array:
    return pa.array(texts, pa.large_string(), from_pandas=True)


def document_frequencies(docs: DataFrame, phrases: Sequence[str], text: str = "text") -> dict[int, int]:
    """How many documents hold each word of ``phrases``, by word hash; one row a word reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unique(np.concatenate(phrase_hashes(phrases)))
        held = np.zeros(len(wanted), dtype=np.int64)
        for batch in batches:
            words = split_words(batch.column(0), LETTERS_DIGITS)
            at = positions_of(words.hashes, wanted)
            which = np.searchsorted(wanted, words.hashes[at])
            row = np.searchsorted(words.first, at, "right") - 1
            held += np.bincount(np.unique(row * len(wanted) + which) % len(wanted), minlength=len(wanted))
        yield pa.RecordBatch.from_pydict({"word": wanted.view(np.int64), "n": held})

    rows = docs.select(F.col(text).alias("text")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"] % 2**64: r["n"] for r in rows.collect()}


def positions_of(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions in ``hashes`` of any of the sorted values ``wanted``."""
    low = np.zeros(1 << 16, dtype=bool)
    low[(wanted & np.uint64(0xFFFF)).astype(np.int64)] = True
    maybe = np.flatnonzero(low[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
    at = np.minimum(np.searchsorted(wanted, hashes[maybe]), len(wanted) - 1)
    return maybe[wanted[at] == hashes[maybe]]


class PhraseIndex:
    """Finds whole phrases in columns of texts by their rarest words."""

    def __init__(self, phrases: Sequence[str], frequencies: dict[int, int]):
        self.phrases = phrase_hashes(phrases)
        #: For each phrase, the offsets of its rarest words, rarest first.
        self.anchors = [
            sorted(range(len(p)), key=lambda i, p=p: (frequencies.get(int(p[i]), 0), i))[:ANCHORS] for p in self.phrases
        ]
        self.rare = np.unique(np.array([p[i] for p, own in zip(self.phrases, self.anchors) for i in own], dtype=np.uint64))

    def places(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, phrase and first word of every occurrence, in that order."""
        postings = positions_of(words.hashes, self.rare)
        rows, which, starts = [], [], []
        for k, (phrase, anchors) in enumerate(zip(self.phrases, self.anchors)):
            begin = None
            for offset in anchors:
                own = postings[words.hashes[postings] == phrase[offset]] - offset
                begin = own if begin is None else np.intersect1d(begin, own, assume_unique=True)
            begin = begin[(begin >= 0) & (begin + len(phrase) <= len(words.hashes))]
            row = np.searchsorted(words.first, begin, "right") - 1
            whole = begin + len(phrase) <= words.first[row + 1]
            for i, word in enumerate(phrase):
                whole[whole] = words.hashes[begin[whole] + i] == word
            rows.append(row[whole])
            starts.append(begin[whole] - words.first[row[whole]])
            which.append(np.full(int(whole.sum()), k))
        rows, which, starts = map(np.concatenate, (rows, which, starts))
        order = np.lexsort((starts, which, rows))
        return rows[order], which[order], starts[order]


class TextIndex:
    """Proposes where licence texts stand, from places of their rarest words."""

    def __init__(self, texts: Sequence[str], key_phrases: Sequence[str], frequencies: dict[int, int]):
        postings = []
        #: Where each text's key phrase begins within it.
        self.key_offsets = []
        for k, (text, phrase) in enumerate(zip(phrase_hashes(texts), phrase_hashes(key_phrases))):
            begins = [i for i in range(len(text)) if np.array_equal(text[i : i + len(phrase)], phrase)]
            if not begins:
                raise ValueError(f"a licence text lacks its key phrase: {key_phrases[k]}")
            self.key_offsets.append(begins[0])
            rarest = sorted(set(text.tolist()), key=lambda w: (frequencies.get(w, 0), w))
            indexed = set(rarest[: max(len(rarest) // INDEXED, AGREEING)])
            postings += [(w, k, i) for i, w in enumerate(text.tolist()) if w in indexed]
        postings.sort()
        self.word = np.array([p[0] for p in postings], dtype=np.uint64)
        self.text, self.offset = (np.array([p[i] for p in postings], dtype=np.int64) for i in (1, 2))

    def proposals(self, words: Words) -> np.ndarray:
        """Rows of (row, text, start) on which enough different words agree; a start counts from the row's first word."""
        if not len(self.word):
            return np.zeros((0, 3), dtype=np.int64)
        at = positions_of(words.hashes, np.unique(self.word))
        low, high = (np.searchsorted(self.word, words.hashes[at], side) for side in ("left", "right"))
        n = high - low
        posting = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        row = np.searchsorted(words.first, at, "right") - 1
        start = np.repeat(at - words.first[row], n) - self.offset[posting]
        same_word = np.searchsorted(self.word, self.word[posting])
        votes = np.unique(np.column_stack([np.repeat(row, n), self.text[posting], start, same_word]), axis=0)
        found, n_words = np.unique(votes[:, :3], axis=0, return_counts=True)
        return found[n_words >= AGREEING]

    def confirmed(self, words: Words, rows: np.ndarray, which: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Which key phrases, found at these places, stand where a proposal of their text puts them."""
        kept = np.zeros(len(rows), dtype=bool)
        proposed = self.proposals(words)
        far = int(np.diff(words.first).max(initial=0)) + int(self.offset.max(initial=0)) + 2 * LEEWAY + 1
        for k, key_offset in enumerate(self.key_offsets):
            own = proposed[proposed[:, 1] == k]
            expected = np.sort(own[:, 0] * 2 * far + own[:, 2] + key_offset)
            mine = np.flatnonzero(which == k)
            place = rows[mine] * 2 * far + starts[mine]
            kept[mine] = np.searchsorted(expected, place + LEEWAY, "right") > np.searchsorted(expected, place - LEEWAY)
        return kept


def scan_licences(
    docs: DataFrame,
    text: str = "text",
    key_phrases: Sequence[tuple[str, str]] = KEY_PHRASES,
    licence_texts: Sequence[tuple[str, str, str]] = LICENCE_TEXTS,
) -> DataFrame:
    """``docs`` with ``n_words`` and ``licences``: label, phrase and first word (from 0) of each notice found.

    ``key_phrases`` are notices of their own, as label and phrase. ``licence_texts`` hold
    label, key phrase and text; such a phrase is listed only within a copy of its text.
    Whole texts are scanned; a null or empty text has no words and no notices.
    Overlapping and repeated notices are all listed, by phrase and place, and repeated
    rows each get their own. Columns of these names that ``docs`` already has are replaced.
    """
    listed = [*key_phrases, *[t[:2] for t in licence_texts]]
    phrases, bodies = [p for _, p in listed], [t[2] for t in licence_texts]
    frequencies = document_frequencies(docs, [*phrases, *bodies], text)
    own = len(key_phrases)

    @F.pandas_udf("struct<n_words:long,phrase:array<int>,start:array<long>>")
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index, texts_index = PhraseIndex(phrases, frequencies), TextIndex(bodies, phrases[own:], frequencies)
        for texts in batches:
            words = split_words(as_arrow(texts), LETTERS_DIGITS)
            rows, which, starts = index.places(words)
            kept = (which < own) | texts_index.confirmed(words, rows, which - own, starts)
            rows, which, starts = rows[kept], which[kept], starts[kept]
            cuts = np.searchsorted(rows, np.arange(1, len(texts)))
            n_words = np.diff(words.first)
            yield pd.DataFrame({"n_words": n_words, "phrase": np.split(which, cuts)[: len(texts)], "start": np.split(starts, cuts)[: len(texts)]})

    labels, texts = (F.array(*[F.lit(x[i]) for x in listed]) for i in (0, 1))
    notices = F.transform(
        F.arrays_zip("_scan.phrase", "_scan.start"),
        lambda x: F.struct(
            F.element_at(labels, x["phrase"] + 1).alias("label"), F.element_at(texts, x["phrase"] + 1).alias("phrase"), x["start"].alias("start")
        ),
    )
    found = docs.withColumn("_scan", scanned(F.col(text)))
    return found.withColumns({"n_words": F.col("_scan.n_words"), "licences": notices}).drop("_scan")


def licence_names(notices: Column) -> Column:
    """The distinct labels of a column of notices, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda x: x["label"]))), ",")


def notice_share(notices: Column, n_words: Column) -> Column:
    """The share of a text's words that stand in its notices, at most 1; 0 without words."""
    words = F.aggregate(notices, F.lit(0), lambda total, x: total + F.size(F.split(x["phrase"], " ")))
    return F.when(n_words > 0, F.least(F.lit(1.0), words / n_words)).otherwise(0.0)
