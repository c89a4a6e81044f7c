"""Byte-pair encoding and decoding of whole texts with a public tokenizer's vocabulary.

Encoding streams through a word with bounded lookahead. A merge can only depend
on symbols further right through a chain of earlier merges that each take away
the next one's left part, so the longest such chain in the merge list bounds how
far right any token boundary can see. The encoder merges a window of symbols,
emits the tokens that end further than that bound before the window's end, and
goes on behind them: memory stays constant however long a word is.
"""

from __future__ import annotations

import codecs
import json
import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CACHED_CHUNKS = 1 << 18
#: Texts whose results are handed on together.
ROWS_AT_ONCE = 256
#: Characters of a text that are split into words at once, and tokens decoded at once.
BLOCK = 1 << 18

NO_MERGE = 1 << 64

_SPACE = regex.compile(r"\s")
#: Separators that str.split takes for white space and the word pattern does not.
_CONTROLS = re.compile("[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte value."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]], sizes: dict[str, int]) -> int:
    """Symbols right of a token boundary that can still decide whether it stays.

    ``merges`` are in order of priority and ``sizes`` has each token's number of
    symbols. ``reach[x]`` is the furthest that a merge with ``x`` on its left has
    to look: over its right part, and on to whatever may take that part away first.
    """
    right_part: dict[str, str] = {}
    reach: dict[str, int] = {}

    def beyond(token: str | None) -> int:
        furthest = 0
        while token is not None:
            furthest = max(furthest, reach.get(token, 0))
            token = right_part.get(token)
        return furthest

    for left, right in merges:
        reach[left] = max(reach.get(left, 0), sizes[right] + beyond(right))
        right_part.setdefault(left + right, right)
    return max(map(beyond, sizes), default=0)


class BytePairCoder(dict):
    """Maps text without white space to its packed token ids, worked out when first asked for."""

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        #: Left and right id to rank and new id, each pair packed into one integer.
        self.merges = {
            self.vocabulary[a] << 32 | self.vocabulary[b]: rank << 32 | self.vocabulary[a + b]
            for rank, (a, b) in reversed([*enumerate(pairs)])
        }
        sizes = {t: len(t.removesuffix(self.suffix) if self.suffix and t != self.suffix else t) or 1 for t in self.vocabulary}
        self.lookahead = sufficient_lookahead(pairs, sizes)
        self.window = 2 * self.lookahead + max(sizes.values(), default=1) + 1
        self.sizes = {self.vocabulary[t]: n for t, n in sizes.items()}
        self.letters = byte_letters()
        self.inner = [self.vocabulary[c] for c in self.letters]
        self.last = [self.vocabulary[c + self.suffix] for c in self.letters]

        steps = spec["normalizer"]["normalizers"] if spec.get("normalizer") else []
        self.steps = [s["type"] for s in steps]
        splits = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.words = regex.compile(splits[0])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

        by_id = {i: t for t, i in [*self.vocabulary.items(), *self.special.items()]}
        self.plain = spec.get("decoder") is None
        byte_of = {c: bytes([b]) for b, c in enumerate(self.letters)}
        self.pieces = [
            by_id.get(i, "").encode() if self.plain else b"".join(byte_of.get(c, c.encode()) for c in by_id.get(i, ""))
            for i in range(max(by_id) + 1)
        ]

    def merged(self, symbols: list[int]) -> list[int]:
        """Tokens of a short run of symbols: the merge of highest priority first, leftmost on a tie."""
        find = self.merges.get
        found = [find(a << 32 | b, NO_MERGE) for a, b in pairwise(symbols)]
        while found and (best := min(found)) != NO_MERGE:
            at = found.index(best)
            symbols[at : at + 2] = [best & 0xFFFFFFFF]
            del found[at]
            if at:
                found[at - 1] = find(symbols[at - 1] << 32 | symbols[at], NO_MERGE)
            if at < len(found):
                found[at] = find(symbols[at] << 32 | symbols[at + 1], NO_MERGE)
        return symbols

    def stream(self, symbols: Iterator[int]) -> Iterator[int]:
        """Tokens of any number of symbols, each emitted as soon as nothing to come can change it."""
        held: list[int] = []
        for symbol in symbols:
            held.append(symbol)
            if len(held) == self.window:
                done = 0
                for token in self.merged(held.copy()):
                    if done + self.sizes[token] > self.window - self.lookahead:
                        break
                    done += self.sizes[token]
                    yield token
                held = held[done:]
        yield from self.merged(held)

    def word(self, word: str) -> list[int]:
        """Token ids of one word, whose last symbol carries the vocabulary's word end."""
        raw = word.encode("utf-8", "replace")
        if len(raw) < self.window:
            return self.merged([*map(self.inner.__getitem__, raw[:-1]), self.last[raw[-1]]])
        return [*self.stream(self.last[b] if i == len(raw) - 1 else self.inner[b] for i, b in enumerate(raw))]

    def __missing__(self, chunk: str) -> bytes:
        ids = [i for word in self.words.findall(self.normal(chunk)) for i in self.word(word)]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(chunk) <= 64:
            if len(self) >= CACHED_CHUNKS:
                self.clear()
            self[chunk] = packed
        return packed

    def normal(self, text: str) -> str:
        for step in self.steps:
            if step == "NFC":
                text = unicodedata.normalize("NFC", text)
            elif step == "Lowercase":  # letter by letter: a final sigma is not special
                text = text.replace("Σ", "σ").lower()
        return text

    def encode(self, text: str | None) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers; none for a null text."""
        out = []
        for part in self.specials.split(text or "") if self.specials else [text or ""]:
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
                continue
            at = 0
            while at < len(part):
                cut = _SPACE.search(part, at + BLOCK)
                stop = cut.start() if cut else len(part)
                block = part[at:stop]
                chunks = _SPACE.split(block) if _CONTROLS.search(block) else block.split()
                out.append(b"".join(map(self.__getitem__, chunks)))
                at = stop
        return b"".join(out)

    def decode(self, packed: bytes | None) -> str:
        """The text of packed token ids, built block by block from bytes that complete a character.

        A vocabulary file without a decoder gives its tokens set apart by blanks.
        Bytes that are no UTF-8 become replacement characters.
        """
        ids = np.frombuffer(packed or b"", dtype="<u4")
        decoder, between = codecs.getincrementaldecoder("utf-8")("replace"), b" " if self.plain else b""
        out = []
        for at in range(0, len(ids), BLOCK):
            block = between.join(map(self.pieces.__getitem__, ids[at : at + BLOCK].tolist()))
            out.append(decoder.decode((between if at else b"") + block))
        return "".join(out) + decoder.decode(b"", True)


@lru_cache(maxsize=2)
def coder(definition: str) -> BytePairCoder:
    """One coder per process and vocabulary file."""
    return BytePairCoder(definition)


def tokenize(docs: DataFrame, path: str, text: str = "text", decoded: bool = False) -> DataFrame:
    """``docs`` with ``token_ids`` and ``n_tokens`` by the vocabulary file at ``path``, read on the driver.

    ``token_ids`` holds little-endian unsigned integers of four bytes. With
    ``decoded``, ``decoded_text`` has what the ids decode to. A null or empty text has
    no tokens and decodes to an empty text. Columns of these names are replaced.
    """
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    added = {"token_ids": "binary", "n_tokens": "long"} | ({"decoded_text": "string"} if decoded else {})
    kept = docs.drop(*added)
    schema = StructType([*kept.schema.fields, *StructType.fromDDL(", ".join(f"{k} {v}" for k, v in added.items())).fields])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(definition.value)
        for whole in batches:
            for at in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                ids = [own.encode(t) for t in batch.column(text).to_pylist()]
                columns = [pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64())]
                if decoded:
                    columns.append(pa.array(map(own.decode, ids), pa.string()))
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=schema.names)

    return kept.mapInArrow(encode, schema)


def decode_tokens(coded: DataFrame, path: str, ids: str = "token_ids") -> DataFrame:
    """``coded`` with ``decoded_text``, the text of its packed token ids; null ids give an empty text."""
    with open(path, encoding="utf-8") as file:
        definition = coded.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = coder(definition.value)
        for packed in batches:
            yield pd.Series([own.decode(p) for p in packed], dtype=object)

    return coded.withColumn("decoded_text", decode(F.col(ids)))
