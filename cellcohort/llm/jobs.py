"""Jobs over the document and vector tables; each takes ``(spark, data_dir)``.

They run the operators of this package over whole tables and reduce long outputs
to digests, so that two runs can be compared row by row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcohort.llm import (
    bpe,
    byte_pairs,
    decontamination,
    hard_negatives,
    language,
    licences,
    line_templates,
    neighbours,
    personal_data,
    ranked_search,
    sharding,
    similarity,
    toxicity,
)
from cellcohort.sources.tables import read_table


def fold(key: str, folds: int) -> Column:
    """A row's cross-validation fold, from the checksum of its key as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of texts linked by 90 % similarity of their three-word shingles."""
    return similarity.near_duplicates(read_table(spark, data_dir, "documents"), similarity.Likeness(width=3, percent=90))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a network that never saw the labels of fold 0 of 5."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    network = toxicity.train_toxicity(docs, labels.where(fold("doc_id", 5) != 0))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), network)
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and lookup slot of every document."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents").select("doc_id"), "doc_id")


def span_text(spans: Column) -> Column:
    """Spans written as kind:start:end and joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document: strict finds by kind, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    kinds = F.transform("strict", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(span_text(F.col("strict")).cast("binary"), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))


def recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its recurring lines: how many went, and the digest of what is left."""
    kept = line_templates.drop_recurring_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_dropped", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in a ten-word window of a benchmark item, and in which items."""
    found = decontamination.find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by profiles learned without fold 2 of 4."""
    docs = read_table(spark, data_dir, "documents")
    profiles = language.train_profiles(docs.where(fold("doc_id", 4) != 2))
    found = language.identify_language(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def word_vocabulary() -> str:
    """The vocabulary file of lower-cased words in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    found = bpe.tokenize(read_table(spark, data_dir, "documents").select("doc_id", "text"), word_vocabulary(), decoded=True)
    return found.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector id."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


#: Key phrases whose every place is counted.
COUNTED_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def licence_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document, with the places of the three most common short notices."""
    found = licences.scan_licences(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    counted = F.filter("licences", lambda x: x["phrase"].isin(*COUNTED_PHRASES))
    starts = F.transform(counted, lambda x: x["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(counted).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        licences.licence_names(counted).alias("base_labels"),
        licences.licence_names(F.col("licences")).alias("labels"),
        licences.notice_share(F.col("licences"), F.col("n_words")).alias("score"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by their words."""
    return ranked_search.search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def byte_ranks() -> str:
    """The rank file for many languages in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def byte_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's byte-level token ids, and the digest of what they decode to."""
    found = byte_pairs.encode_bytes(read_table(spark, data_dir, "documents").select("doc_id", "text"), byte_ranks(), decoded=True)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return found.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded_bytes", 256).alias("decoded_sha256")
    )


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, after every seventh vector's label moved on by one of ten."""
    vectors = read_table(spark, data_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 50 == 0)
