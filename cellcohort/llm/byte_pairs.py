"""Byte-level pair encoding and decoding with a public rank file, as recursive DuckDB queries in each task.

A word starts as one row for each byte. Neighbouring tokens are joined with the
merge table, the pair of lowest rank is contracted (the leftmost on a tie), and so
on until no pair of a word can be merged. Tokens turn back into text by joining
their bytes in order. Spark hands texts to the tasks; a task holds a few megabytes
of them at a time, and each distinct word is worked out once.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cellcohort.llm.words import SLICE_BYTES, sliced

#: How rank files of this kind split a text; each match is encoded on its own.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space by Unicode's definition, which Python's own ``\s`` exceeds by four separators.
_BLANK = r"\t-\r \x85\xa0  -     　"
#: A text can be cut before white space that follows anything else, as no word spans that place.
_BREAK = re.compile(f"(?<=[^{_BLANK}])(?=[{_BLANK}])")

#: Characters, and tokens to decode, that are worked through at once.
BLOCK = 1 << 22
KNOWN_WORDS = 1 << 20
#: Runs of bytes above this length are contracted in many places at once.
LONG_RUN = 96

#: Contracts the leftmost pair of lowest rank of every run, until none is left.
CONTRACT = """
WITH RECURSIVE tokens AS (
    SELECT run, pos, token, next_pos, rank, 0 AS step
    FROM (SELECT *, lead(token) OVER own AS next_token, lead(pos) OVER own AS next_pos FROM letters WINDOW own AS (PARTITION BY run ORDER BY pos))
    LEFT JOIN pairs ON token = a AND next_token = b
    UNION ALL
    SELECT run, pos, token, next_pos, pairs.rank, step
    FROM (
        SELECT run, pos, new_token AS token, lead(new_token) OVER own AS next_token, lead(pos) OVER own AS next_pos, step
        FROM (
            SELECT run, pos, step + 1 AS step, CASE WHEN pos = best_pos THEN best_rank ELSE token END AS new_token
            FROM tokens
            JOIN (
                SELECT run, min(rank) AS best_rank, arg_min(pos, rank::BIGINT << 32 | pos) AS best_pos, arg_min(next_pos, rank::BIGINT << 32 | pos) AS taken
                FROM tokens WHERE rank IS NOT NULL GROUP BY run
            ) USING (run)
            WHERE pos <> taken
        ) WINDOW own AS (PARTITION BY run ORDER BY pos)
    ) AS merged
    LEFT JOIN pairs ON merged.token = a AND next_token = b
)
SELECT pos, token FROM tokens JOIN (SELECT run, max(step) AS step FROM tokens GROUP BY run) USING (run, step) ORDER BY pos
"""

#: The same for long runs. All places of the lowest rank are contracted in one step.
#: Where a pair with the new token could come before the next place, only places are
#: taken that no token can reach from the one before. Places that overlap alternate.
#: Only the latest state of each position is kept.
CONTRACT_LONG = """
WITH RECURSIVE tokens(run, pos, token, rank, settled) USING KEY (run, pos) AS (
    SELECT run, pos, token, rank, settled
    FROM (SELECT *, lead(token) OVER (PARTITION BY run ORDER BY pos) AS next_token FROM letters)
    LEFT JOIN pairs ON token = a AND next_token = b
    UNION ALL
    SELECT run, pos, merged.token, pairs.rank, pairs.settled
    FROM (
        SELECT run, pos, token, CASE WHEN token IS NOT NULL THEN lead(token) OVER (PARTITION BY run, token IS NULL ORDER BY pos) END AS next_token
        FROM (
            SELECT run, pos, CASE WHEN lag(chosen) OVER own THEN NULL WHEN chosen THEN lowest ELSE token END AS token
            FROM (
                SELECT *, hit AND (place - coalesce(max(CASE WHEN NOT hit THEN place END) OVER own, 0)) % 2 = 1
                    AND (lasting OR coalesce(pos - max(CASE WHEN hit THEN pos END) OVER before >= getvariable('reach'), true)) AS chosen
                FROM (
                    SELECT run, pos, token, lowest, lasting, rank IS NOT DISTINCT FROM lowest AS hit, row_number() OVER (PARTITION BY run ORDER BY pos) AS place
                    FROM tokens
                    JOIN (SELECT run, min(rank) AS lowest, arg_min(settled, rank) AS lasting FROM tokens WHERE token IS NOT NULL GROUP BY run HAVING lowest IS NOT NULL) USING (run)
                    WHERE token IS NOT NULL
                ) WINDOW own AS (PARTITION BY run ORDER BY pos), before AS (own ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            ) WINDOW own AS (PARTITION BY run ORDER BY pos)
        )
    ) AS merged
    LEFT JOIN pairs ON merged.token = a AND next_token = b
)
SELECT pos, token FROM tokens WHERE token IS NOT NULL ORDER BY pos
"""

DECODE = """
SELECT text, unhex(string_agg(bytes, '' ORDER BY pos)) AS decoded
FROM coded JOIN pieces USING (token) GROUP BY text ORDER BY text
"""


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Each token's bytes and rank, which is also its id, from lines of base64 text and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


def blocks(text: str) -> Iterator[str]:
    """``text`` in pieces of about ``BLOCK`` characters that can be encoded apart."""
    at = 0
    while at < len(text):
        cut = _BREAK.search(text, at + BLOCK)
        stop = cut.start() if cut else len(text)
        yield text[at:stop]
        at = stop


class PairCoder:
    """Encodes and decodes texts by one rank file, in an in-memory database of its own."""

    def __init__(self, lines: bytes):
        self.ranks = ranks = read_ranks(lines)
        self.known: dict[str, bytes] = {}
        self.words = regex.compile(WORD_PATTERN)
        self.letters = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        #: Whether two bytes stand side by side in any token; elsewhere a word can be cut.
        self.beside = np.zeros((256, 256), dtype=bool)
        for token in ranks:
            self.beside[[*token[:-1]], [*token[1:]]] = True

        self.db = duckdb.connect(config={"threads": 1})
        self.db.execute(f"SET VARIABLE reach = {2 * max(map(len, ranks))}")
        halves = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        a, b, rank = np.array(halves, dtype=np.int32).reshape(-1, 3).T
        first_use = np.full(max(ranks.values()) + 1, np.iinfo(np.int32).max)
        np.minimum.at(first_use, a, rank)
        np.minimum.at(first_use, b, rank)
        #: ``settled``: no pair with the new token has a lower rank than the token itself.
        self.ask("CREATE TABLE pairs AS SELECT * FROM given", given={"a": a, "b": b, "rank": rank, "settled": first_use[rank] > rank})
        self.ask("CREATE TABLE pieces AS SELECT * FROM given", given={"token": np.array([*ranks.values()], dtype=np.int32), "bytes": [t.hex() for t in ranks]})

    def ask(self, query: str, **tables: dict) -> pa.Table | None:
        """The result of ``query`` over columns given as named tables."""
        for name, columns in tables.items():
            self.db.register(name, pa.table(columns))
        found = self.db.sql(query)
        result = found.to_arrow_table() if found is not None else None
        for name in tables:
            self.db.unregister(name)
        return result

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Packed token ids of each word."""
        raw = np.frombuffer(b"".join(words), dtype=np.uint8)
        ends = np.cumsum([len(w) for w in words])
        opens = np.ones(len(raw), dtype=bool)
        opens[1:] = ~self.beside[raw[:-1], raw[1:]]
        opens[ends[:-1]] = True
        run = np.cumsum(opens, dtype=np.int32) - 1
        long = np.bincount(run)[run] > LONG_RUN
        pos, token = [], []
        for own, query in ((~long, CONTRACT), (long, CONTRACT_LONG)):
            if own.any():
                found = self.ask(query, letters={"run": run[own], "pos": np.flatnonzero(own).astype(np.int32), "token": self.letters[raw[own]]})
                pos.append(found["pos"].to_numpy())
                token.append(found["token"].to_numpy())
        pos, token = np.concatenate(pos), np.concatenate(token).astype("<i4")
        if long.any():
            order = np.argsort(pos)
            pos, token = pos[order], token[order]
        packed, cuts = token.tobytes(), (4 * np.searchsorted(pos, ends)).tolist()
        return [packed[a:b] for a, b in zip([0, *cuts], cuts)]

    def learn(self, words: list[str]) -> None:
        """Work out the token ids of new words."""
        raw = [w.encode("utf-8", "replace") for w in words]
        others = [w for w in raw if w not in self.ranks]
        merged = iter(self.merge(others) if others else [])
        self.known.update((w, self.ranks[r].to_bytes(4, "little") if r in self.ranks else next(merged)) for w, r in zip(words, raw))

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Packed token ids (little-endian, four bytes each) of whole texts; none for a null text."""
        out: list[list[bytes]] = []
        held: list[tuple[int, list[str]]] = []

        def work_off() -> None:
            words = set().union(*(own for _, own in held))
            if len(self.known) + len(words) > KNOWN_WORDS:
                self.known.clear()
            self.learn([*(words - self.known.keys())])
            for row, own in held:
                out[row].append(b"".join(map(self.known.__getitem__, own)))
            held.clear()

        size = 0
        for row, text in enumerate(texts):
            out.append([])
            for block in blocks(text or ""):
                held.append((row, self.words.findall(block)))
                size += len(block)
                if size >= BLOCK:
                    work_off()
                    size = 0
        work_off()
        return [b"".join(own) for own in out]

    def decode(self, packed: list[bytes]) -> list[bytes]:
        """The bytes that each text's packed token ids stand for; unknown ids stand for nothing."""
        ids = np.frombuffer(b"".join(packed), dtype="<i4")
        text = np.repeat(np.arange(len(packed)), [len(p) // 4 for p in packed])
        out: list[list[bytes]] = [[] for _ in packed]
        for at in range(0, len(ids), BLOCK):
            own = slice(at, at + BLOCK)
            found = self.ask(DECODE, coded={"text": text[own], "token": ids[own], "pos": np.arange(len(ids[own]))})
            for row, decoded in zip(found["text"].to_pylist(), found["decoded"].to_pylist()):
                out[row].append(decoded)
        return [b"".join(own) for own in out]


@lru_cache(maxsize=1)
def coder(lines: bytes) -> PairCoder:
    """One coder per process and rank file."""
    return PairCoder(lines)


def encode_bytes(docs: DataFrame, path: str, text: str = "text", decoded: bool = False) -> DataFrame:
    """``docs`` with ``token_ids``, an array of integers, by the rank file at ``path``, read on the driver.

    With ``decoded``, ``decoded_bytes`` has what the ids decode to. There are no special
    tokens. A null or empty text has no tokens and decodes to nothing. Repeated rows each
    get their own tokens. Columns of these names are replaced.
    """
    with open(path, "rb") as file:
        lines = docs.sparkSession.sparkContext.broadcast(file.read())
    added = {"token_ids": "array<int>"} | ({"decoded_bytes": "binary"} if decoded else {})
    kept = docs.drop(*added)
    schema = StructType([*kept.schema.fields, *StructType.fromDDL(", ".join(f"{k} {v}" for k, v in added.items())).fields])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(lines.value)
        for batch in sliced(batches, text, 4 * SLICE_BYTES):
            ids = own.encode(batch.column(text).to_pylist())
            offsets = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
            columns = [pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), dtype="<i4"))]
            if decoded:
                columns.append(pa.array(own.decode(ids), pa.binary()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=schema.names)

    return kept.mapInArrow(encode, schema)
