"""Byte-level tokens against the public library that reads the same rank file."""

from __future__ import annotations

import random

import pytest
import tiktoken

from cellcohort.llm.byte_pairs import WORD_PATTERN, PairCoder, encode_bytes, read_ranks
from cellcohort.llm.jobs import byte_ranks

# Made-up texts, some of them no sensible writing at all.
TEXTS = [
    None,
    "",
    " ",
    "  two blanks, it's   three\n\n\tand a tab \n ",
    "IT'S we'll I'd 'tis 1234567 3.14",
    "Ünïcode 漢字かな 한국어 　x\x1c\x1dy\x85z​ 👍🏽",
    "<|endoftext|>",
    "\x00\x01",
    "a" * 20_000,
    "=-" * 400,
    "".join(random.Random(1).choice("0123456789") for _ in range(2_000)),
    "".join(random.Random(2).choice("etaoins") for _ in range(2_000)),
    "".join(chr(random.Random(i).randrange(1, 0x3000)) for i in range(2_000)),
]


@pytest.fixture(scope="module")
def library():
    with open(byte_ranks(), "rb") as file:
        return tiktoken.Encoding("own", pat_str=WORD_PATTERN, mergeable_ranks=read_ranks(file.read()), special_tokens={})


def test_tokens_equal_the_library_and_decode_to_the_text(spark, library):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS * 2)], "doc_id long, text string, token_ids string")
    found = encode_bytes(docs, byte_ranks(), decoded=True).collect()
    assert [r.token_ids for r in found] == [library.encode_ordinary(r.text or "") for r in found]
    assert [bytes(r.decoded_bytes).decode() for r in found] == [r.text or "" for r in found]


def test_given_documents(spark, sf0001, library):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("text")
    found = encode_bytes(docs, byte_ranks()).collect()
    assert [r.token_ids for r in found] == [library.encode_ordinary(r.text or "") for r in found]


def test_an_empty_table_has_no_tokens(spark):
    assert encode_bytes(spark.createDataFrame([], "text string"), byte_ranks()).count() == 0


def test_a_full_memory_of_words_changes_nothing(monkeypatch, library):
    monkeypatch.setattr("cellcohort.llm.byte_pairs.KNOWN_WORDS", 3)
    monkeypatch.setattr("cellcohort.llm.byte_pairs.BLOCK", 16)
    with open(byte_ranks(), "rb") as file:
        coder = PairCoder(file.read())
    text = "one two  three four five two one six seven eight nine ten"
    ids = coder.encode([text, None, text])
    assert [coder.decode(ids)[i].decode() for i in range(3)] == [text, "", text]
    assert ids[0] == b"".join(i.to_bytes(4, "little") for i in library.encode_ordinary(text))
