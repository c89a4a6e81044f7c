"""Words of whole text columns as 64-bit hashes, computed from Arrow's UTF-8 bytes.

Word rules here only name ASCII characters, so a word is a run of bytes and no
text has to be decoded. Texts are worked through in pieces of about a megabyte,
cut between words, so memory does not follow the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
#: Texts that are worked through together take so many bytes, unless one alone takes more.
SLICE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes of words made of ASCII letters, digits and everything beyond ASCII.
LETTERS_DIGITS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Bytes of words set apart by blanks, tabs and line breaks.
NOT_BLANK = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


def sliced(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batches`` cut into runs of rows whose texts take about ``size`` bytes at most."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(batch):
            stop = max(int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")), at + 1)
            yield batch.slice(at, stop - at)
            at = stop


def mix(x: np.ndarray | int, salt: int = 0) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the splitmix64 finaliser)."""
    with np.errstate(over="ignore"):
        x = np.asarray(x, dtype=np.uint64) + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x9E3779B97F4A7C15) % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_CODES = mix(np.arange(256))[LOWER]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < length:
        table = np.full(max(length, PIECE_BYTES + 4096), base, dtype=np.uint64)
        table[0] = 1
        with np.errstate(over="ignore"):
            table = np.multiply.accumulate(table)
        if length <= PIECE_BYTES + 4096:
            _powers[base] = table
    return table


@dataclass
class Words:
    """Words of a column of texts: row ``i`` owns the words from ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def split_words(column: pa.Array, inside: np.ndarray) -> Words:
    """Every word of every text, A-Z lower-cased, with its byte range; a null text has none.

    ``inside`` says for each byte value whether it belongs to a word.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    at, end = (int(offsets[0]), int(offsets[-1])) if len(offsets) else (0, 0)
    hashes, starts, ends = [], [], []
    while at < end:
        stop = min(at + PIECE_BYTES, end)
        while stop < end and inside[data[stop]] and inside[data[stop - 1]]:
            following = ~inside[data[stop : stop + 4096]]
            stop = min(stop + (int(following.argmax()) if following.any() else 4096), end)
        piece = data[at:stop]
        word = inside[piece]
        opens, closes = word.copy(), word.copy()
        opens[1:] &= ~word[:-1]
        closes[:-1] &= ~word[1:]
        edges = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, stop, "left")] - at
        opens[edges] = word[edges]
        closes[edges - 1] = word[edges - 1]
        s, e = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        with np.errstate(over="ignore"):
            sums = np.zeros(len(piece) + 1, dtype=np.uint64)
            np.cumsum(_BYTE_CODES[piece] * _power_table(_BASE, len(piece))[: len(piece)], out=sums[1:])
            hashes.append(mix((sums[e] - sums[s]) * _power_table(_BASE_INVERSE, len(piece))[s]))
        starts.append(s + at)
        ends.append(e + at)
        at = stop
    joined = [np.concatenate(x) if x else np.zeros(0, dtype=t) for x, t in ((hashes, np.uint64), (starts, np.int64), (ends, np.int64))]
    return Words(joined[0], np.searchsorted(joined[1], offsets, "left"), joined[1], joined[2], data)
