"""Text operators against brute force on small tables with nulls, blanks, repeats and long texts."""

from __future__ import annotations

import os
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cellcohort.llm import bpe, decontamination, language, licences, line_templates, personal_data, sharding, similarity, toxicity

SCHEMA = "doc_id long, text string, id string, words string"
WORDS = [f"w{i}" for i in range(60)]
# Made up for these tests, addresses and numbers included.
TEXTS = [
    None,
    "",
    "  \n\t ",
    "one",
    "One",
    " ".join(WORDS),
    " ".join(WORDS),
    " ".join([*WORDS[:-1], "other"]),
    " ".join(WORDS[30:] + WORDS[:30]),
    "Écrire à ana.b@mail.example.com ou 10.0.0.1, 999.1.1.1; +1 (555) 010-0199 4111 1111 1111 1111 é🙂",
    "Released under the MIT License. Apache License, Version 2.0; CC BY-NC; under the mit license",
    "word " * 30_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(TEXTS)], SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_near_duplicates_equal_all_pairs(docs):
    found = by_id(similarity.near_duplicates(docs, similarity.Likeness(width=3, percent=90)))
    sets = {}
    for i, t in enumerate(TEXTS):
        words = re.findall(r"[^ \t-\r]+", (t or "").lower())
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if both and 100 * both >= 90 * either:
                group[a] = group[b] = min(group[a], group[b])
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_decontamination_marks_words_of_whole_windows(spark, docs):
    items = spark.createDataFrame([("a", " ".join(WORDS[5:20])), ("b", "ONE"), ("c", None), ("d", " ".join(WORDS[5:9]) + " never")], "item_id string, text string")
    found = by_id(decontamination.find_contamination(docs, items))
    assert found[5]["hit_words"] == list(range(5, 20)) and found[5]["items"] == ["a"]
    assert found[3]["hit_words"] == found[4]["hit_words"] == [0] and found[4]["items"] == ["b"]
    assert found[0]["n_words"] == 0 and found[0]["hit_words"] == [] and found[11]["n_words"] == 30_000
    assert len(found) == len(TEXTS)


def test_personal_data_keeps_strict_spans(docs):
    found = by_id(personal_data.find_personal_data(docs))
    text = TEXTS[9]
    spans = {(s["kind"], text[s["start"] : s["end"]]) for s in found[9]["strict"]}
    assert ("email", "ana.b@mail.example.com") in spans and ("ip", "10.0.0.1") in spans
    assert {k for k, _ in spans} <= {"email", "ip", "card", "phone"} and not any(m.startswith("999") for _, m in spans)
    assert all(set(map(tuple, r["strict"])) <= set(map(tuple, r["spans"])) for r in found.values())
    assert found[0]["spans"] == found[1]["spans"] == []


def test_licences_and_their_places(docs):
    found = by_id(licences.scan_licences(docs))
    places = sorted((x["label"], x["start"]) for x in found[10]["licences"])
    assert places == [("apache-2", 5), ("cc-by-nc", 10), ("mit", 1), ("mit", 13)]
    assert found[0]["n_words"] == 0 and found[0]["licences"] == []


def test_language_of_held_out_texts(spark):
    rows = [("de", "der hund und die katze sind nicht zu hause"), ("en", "the dog and the cat are not at the house"), (None, "the"), ("en", None)] * 3
    profiles = language.train_profiles(spark.createDataFrame(rows, "lang string, text string"))
    asked = spark.createDataFrame([(1, "die maus und der hund"), (2, "the mouse and that thing"), (3, None), (4, "12 !")], "doc_id long, text string")
    assert {i: r["lang_pred"] for i, r in by_id(language.identify_language(asked, profiles)).items()} == {1: "de", 2: "en", 3: "und", 4: "und"}


def test_toxicity_learns_telling_words(spark):
    texts = [f"{WORDS[i % 50]} {'vile ' if i % 3 == 0 else ''}{WORDS[i % 7]} and {WORDS[i % 11]}" for i in range(600)]
    docs = spark.createDataFrame([*enumerate(texts), (600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(500)] + [(600, 0), (None, 1)], "doc_id long, toxic int")
    found = by_id(toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)))
    assert sum((found[i]["toxicity"] >= 0.5) == (i % 3 == 0) for i in range(500, 600)) >= 95
    assert all(0 <= r["toxicity"] <= 1 for r in found.values()) and len(found) == 602


def test_toxicity_thresholds_come_from_all_other_labels(spark):
    # Made-up texts; those in Spanish have too few toxic labels for a threshold of their own.
    texts = [f"{'el los' if i % 20 == 0 else 'the of'} {WORDS[i % 50]} {'vile ' if i % 3 == 0 else ''}{WORDS[i % 7]}" for i in range(500)]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(500)], "doc_id long, toxic int")
    network = toxicity.train_toxicity(docs, labels, max_rows=40)
    german, english, spanish, french, unknown = network.thresholds
    assert english != 0.5 and german == spanish == french == unknown != 0.5


def test_toxicity_learns_from_every_part_of_long_texts(spark):
    # Made-up texts of 6,000 words, of which a toxic one has a single telling word.
    texts = [" ".join(["vile" if k == 120 and i % 2 else WORDS[(i + k) % 50] for k in range(6000)]) for i in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (300, "w1 vile w2"), (301, "w1 w2")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, toxic int")
    found = by_id(toxicity.score_toxicity(docs.where("doc_id >= 300"), toxicity.train_toxicity(docs, labels)))
    assert found[301]["toxicity"] < 0.5 <= found[300]["toxicity"]


def test_recurring_lines_stay_once(spark):
    footer = "Copyright {} by the makers of this page all rights reserved"
    rows = [(i, f"Own text number{'x' * i} here\n{footer.format(2000 + i)}\n\nlast{'y' * i}") for i in range(8)] + [(8, None), (9, "")]
    found = by_id(line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [i for i in range(8) if "Copyright" in found[i]["text"]] == [0]
    assert all(found[i]["text"] == rows[i][1].replace("\n" + footer.format(2000 + i), "") for i in range(1, 8))
    assert found[8]["text"] is None and found[9]["text"] == ""


def test_rows_of_numbers_recur_only_as_exact_text(spark):
    # Made-up measurements: every document has its own, and one row that all share.
    rows = [(i, f"{i}.5 1{i}.1 {i * i}\n2019 7 33\n{i} {i + 1} of {i + 2} {i + 3}") for i in range(8)]
    found = by_id(line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[0]["text"] == rows[0][1]
    assert all(found[i]["text"] == rows[i][1].replace("\n2019 7 33", "") for i in range(1, 8))


def test_shards_are_even_and_stable():
    names = [f"s{i}" for i in range(10)]
    full, fewer = sharding.fill_slots(names, 4099), sharding.fill_slots(names[:-1], 4099)
    sizes = [full.count(k) for k in range(10)]
    assert max(sizes) - min(sizes) <= 1
    assert sum(a != b for a, b in zip(full, fewer) if a != 9) < 0.25 * len(full)


def test_tokens_equal_the_library(docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    own = bpe.BytePairCoder(open(path, encoding="utf-8").read())
    for text in [*TEXTS, "ab" * 3000, "ΑΣ Σ don't <|endoftext|>x", "\x1ca\x1c b", "théing" * 700]:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert own.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)
    coded = bpe.decode_tokens(bpe.tokenize(docs, path, decoded=True).withColumnRenamed("decoded_text", "before"), path)
    assert coded.where("before <> decoded_text").count() == 0


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert similarity.near_duplicates(none).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert line_templates.drop_recurring_lines(none).count() == 0
    assert licences.scan_licences(none).count() == 0
    assert language.identify_language(none, language.train_profiles(none.withColumn("lang", F.lit("en")))).count() == 0
    assert decontamination.find_contamination(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert toxicity.score_toxicity(none, toxicity.train_toxicity(none, none.withColumn("toxic", F.lit(1)))).count() == 0
