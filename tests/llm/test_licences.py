"""Licence scans: edited licence texts, phrases out of place, and notices against a direct search."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from cellcohort.llm.licence_texts import LICENCE_TEXTS
from cellcohort.llm.licences import KEY_PHRASES, TextIndex, phrase_hashes, scan_licences
from cellcohort.llm.words import LETTERS_DIGITS, split_words

TEXTS = {label: text for label, _, text in LICENCE_TEXTS}
PHRASES = {label: phrase for label, phrase, _ in LICENCE_TEXTS}


def labels(spark, texts):
    docs = spark.createDataFrame(enumerate(texts), "doc_id int, text string")
    return [{x["label"] for x in r["licences"]} for r in scan_licences(docs).orderBy("doc_id").collect()]


def test_licence_texts_are_found_whole_edited_and_together(spark):
    edited = TEXTS["zlib"].replace("In no event will the authors", "In no event will Ana Example and the other authors")
    several = "\n\n".join(["Notes on parts of this program.", TEXTS["zlib"], "word " * 3000, TEXTS["unlicense"]])
    found = labels(spark, [*TEXTS.values(), edited, several, None, "", "plain words"])
    assert all(label in own for label, own in zip(TEXTS, found))
    assert found[len(TEXTS) :] == [{"zlib"}, {"zlib", "unlicense"}, set(), set(), set()]


def test_a_key_phrase_without_its_text_names_no_licence(spark):
    apart = TEXTS["zlib"].replace("Altered source versions must be plainly marked as such", "") + " word" * 200 + " " + PHRASES["zlib"]
    assert labels(spark, [PHRASES["zlib"], apart, TEXTS["zlib"].split("2. Altered")[0]]) == [set(), set(), set()]


def test_rarity_decides_which_texts_are_proposed():
    label = "zlib"
    some = " ".join(re.findall(r"\w+", TEXTS[label].lower())[:20])
    words = split_words(pa.array([some]), LETTERS_DIGITS)
    every, known = (set(phrase_hashes([t])[0].tolist()) for t in (TEXTS[label], some))
    for common, proposed in ((every - known, True), (known, False)):
        index = TextIndex([TEXTS[label]], [PHRASES[label]], {w: 1000 if w in common else 1 for w in every})
        assert ([0, 0, 0] in index.proposals(words).tolist()) == proposed


def test_notices_equal_a_direct_search(spark):
    rng = random.Random(4)
    pool = [p for _, p in KEY_PHRASES] + ["the", "MIT", "license", "under the", "cc by", "Version 2", "été", "x"]
    texts = [rng.choice([" ", ", ", "-"]).join(rng.choices(pool, k=rng.randrange(12))) for _ in range(300)]
    found = scan_licences(spark.createDataFrame(enumerate(texts), "doc_id int, text string"), licence_texts=()).collect()
    for r in found:
        words = re.findall(r"[^\x00-/:-`{-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), r["text"]))
        expected = {(a, p, i) for a, p in KEY_PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()}
        assert r["n_words"] == len(words) and {tuple(x) for x in r["licences"]} == expected and len(r["licences"]) == len(expected)
