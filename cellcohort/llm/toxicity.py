"""Toxicity scores from a small convolutional text classifier.

Words are hashed to embeddings; filters over one, two and three words are
max-pooled over the whole text and feed a logistic output. Training is plain
stochastic gradient descent in numpy. Afterwards every filter's response to every
embedding is tabulated, so scoring a text of any length is table look-ups and sums.

Each language has its own decision threshold, chosen on all labelled rows the network
did not fit, and scores are rescaled so that 0.5 is that threshold. The language
comes from the text's function words, never from a stored column.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcohort.llm.words import LETTERS_DIGITS, split_words

#: Most labelled rows that the network is fitted on, those with the lowest hash of their key.
TRAINING_ROWS = 6000
#: One labelled row in so many is never fitted, so that small tables have rows for the thresholds too.
SPARE = 5
#: Parts of equal width that scores are counted in to choose thresholds.
SCORE_BINS = 1000
BUCKET_BITS = 22
WIDTHS = (1, 2, 3)
#: Step size of the first epoch; output layer and filters take a tenth of it.
RATE = 0.1

#: Common function words that tell languages apart.
FUNCTION_WORDS = {
    "de": "der die das und den von zu mit sich auf ist nicht ein eine dem des für im",
    "en": "the of and to in is was for that it with as on are this be by from",
    "es": "el los las que del se por con para una su al lo como más no es y",
    "fr": "le les et des du une est dans qui pour au sur pas plus par ce il aux",
}


@dataclass
class Network:
    """What scoring needs: embedding row by word bucket, filter responses, output layer, thresholds."""

    rows: np.ndarray
    responses: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    offset: float
    thresholds: np.ndarray


def function_word_hashes() -> list[np.ndarray]:
    texts = pa.array([FUNCTION_WORDS[k] for k in sorted(FUNCTION_WORDS)])
    words = split_words(texts, LETTERS_DIGITS)
    return [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]


def buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def pooled(ids: np.ndarray, responses: list[np.ndarray], bias: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each filter's largest response over the text, and the word positions it came from."""
    tops, places = [], []
    for width in WIDTHS:
        padded = np.concatenate([ids, np.zeros(width - 1, dtype=ids.dtype)])
        parts = responses[sum(range(width)) : sum(range(width)) + width]
        heat = sum(part[padded[j : len(padded) - width + 1 + j]] for j, part in enumerate(parts))
        where = heat.argmax(axis=0)
        tops.append(heat[where, np.arange(heat.shape[1])])
        places.append(np.stack([padded[where + j] for j in range(width)]))
    return np.maximum(np.concatenate(tops) + bias, 0), places


def train_network(texts: list[np.ndarray], labels: np.ndarray, size: int = 8, filters: int = 4, epochs: int = 6, seed: int = 1) -> Network:
    """Fit the network on texts given as word buckets; every threshold is 0.5."""
    rng = np.random.default_rng(seed)
    seen = np.concatenate([np.unique(t) for t in texts] or [np.zeros(0, dtype=np.int64)])
    common, counts = np.unique(seen, return_counts=True)
    frequent = np.argsort(-counts, kind="stable")[: (1 << 16) - 1]
    common = np.sort(common[frequent[counts[frequent] >= 4]])
    rows = np.zeros(1 << BUCKET_BITS, dtype=np.uint16)
    rows[common] = np.arange(1, len(common) + 1)

    embedding = rng.normal(0, 0.02, (len(common) + 1, size))
    embedding[0] = 0
    kernels = [rng.normal(0, size**-0.5, (width, size, filters)) for width in WIDTHS]
    bias, output = np.zeros(filters * len(WIDTHS)), np.abs(rng.normal(0.5, 0.1, filters * len(WIDTHS)))
    ids = [rows[t] for t in texts]
    fitted = [i for i in range(len(ids)) if len(ids[i])]
    share = float(np.mean(labels)) if len(labels) else 0.5
    offset = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    tabulate = lambda: [(embedding @ kernel[j]).astype(np.float32) for kernel in kernels for j in range(len(kernel))]
    for epoch in range(epochs):
        rate = RATE * (1 - epoch / epochs)
        for step, i in enumerate(rng.permutation(fitted)):
            if step % 32 == 0:
                responses = tabulate()
            features, places = pooled(ids[i], responses, bias)
            error = 1 / (1 + np.exp(-np.clip(features @ output + offset, -30, 30))) - labels[i]
            back = np.where(features > 0, error * output, 0)
            output -= 0.1 * rate * error * features
            offset -= 0.1 * rate * error
            bias -= 0.1 * rate * back
            for k, (kernel, at) in enumerate(zip(kernels, places)):
                own = back[k * filters : (k + 1) * filters]
                for j in range(len(kernel)):
                    change = (kernel[j] * own).T
                    kernel[j] -= 0.1 * rate * embedding[at[j]].T * own
                    np.subtract.at(embedding, at[j], rate * change)
            embedding[0] = 0
    return Network(rows, tabulate(), bias, output, offset, np.full(len(FUNCTION_WORDS) + 1, 0.5))


def best_threshold(counts: np.ndarray, otherwise: float) -> float:
    """The cut with the highest F1, midway between two filled bins; ``otherwise`` with fewer than ten positives.

    ``counts`` has a row for each score bin with its number of negatives and positives.
    """
    positives = counts[:, 1].sum()
    if positives < 10:
        return otherwise
    filled = np.flatnonzero(counts.sum(axis=1))[::-1]
    above = np.cumsum(counts[filled], axis=0)
    at = int((2 * above[:, 1] / (above.sum(axis=1) + positives)).argmax())
    below = filled[at + 1] + 1 if at + 1 < len(filled) else filled[at]
    return float(np.clip((filled[at] + below) / 2 / len(counts), 0.02, 0.98))


def raw_score(net: Network, words: np.ndarray) -> float:
    """The network's own output for a text's word buckets; without words, its features are all zero."""
    features = np.zeros(len(net.output))
    for at in range(0, len(words), 1 << 16):
        part = net.rows[words[max(at - max(WIDTHS) + 1, 0) : at + (1 << 16)]].astype(np.int64)
        features = np.maximum(features, pooled(part, net.responses, net.bias)[0])
    return float(1 / (1 + np.exp(-np.clip(features @ net.output + net.offset, -30, 30))))


def text_language(hashes: np.ndarray, known: list[np.ndarray]) -> int:
    """Index of the language with most function words in the text; the number of languages if none occurs."""
    hits = [int(np.isin(hashes, own).sum()) for own in known]
    return int(np.argmax(hits)) if max(hits) else len(known)


def judged(net: Network, texts: pa.Array, known: list[np.ndarray]) -> Iterator[tuple[float, int]]:
    """The network's own output for every text, and the index of the text's language."""
    words = split_words(texts, LETTERS_DIGITS)
    for a, b in zip(words.first[:-1], words.first[1:]):
        own = words.hashes[a:b]
        yield raw_score(net, buckets(own)), text_language(own, known)


def language_thresholds(rows: DataFrame, labels: DataFrame, network: Network) -> np.ndarray:
    """The best threshold of each language over the ``text`` of ``rows`` whose ``id`` has a ``label`` in ``labels``.

    A language with fewer than ten toxic rows gets the best one over all languages.
    Texts are scored before the join, so that only their scores are moved.
    """
    sent = rows.sparkSession.sparkContext.broadcast(network)

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, known = sent.value, function_word_hashes()
        for batch in batches:
            found = [(min(int(score * SCORE_BINS), SCORE_BINS - 1), language) for score, language in judged(net, batch.column("text"), known)]
            bins, languages = (pa.array([x[k] for x in found], pa.int32()) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column("id"), languages, bins], names=["id", "language", "bin"])

    counts = np.zeros((len(network.thresholds), SCORE_BINS, 2))
    scored = rows.where("id is not null").mapInArrow(binned, f"id {rows.schema['id'].dataType.simpleString()}, language int, bin int")
    for r in scored.join(labels, "id").groupBy("language", "bin", "label").count().collect():
        counts[r["language"], r["bin"], r["label"]] = r["count"]
    overall = best_threshold(counts.sum(axis=0), 0.5)
    return np.array([best_threshold(own, overall) for own in counts])


def train_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", max_rows: int = TRAINING_ROWS) -> Network:
    """A network fitted on the texts of at most ``max_rows`` rows of ``labels``, those whose ``key`` hashes lowest.

    Whole texts are fitted, four bytes a word on the driver. All other rows of
    ``labels`` are scored by the network and set the thresholds.
    Rows without a key, a text or a label of 0 or 1 teach nothing. Without any row
    left, every text gets the same score.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch.column("text"), LETTERS_DIGITS)
            packed = [buckets(words.hashes[a:b]).astype("<i4").tobytes() for a, b in zip(words.first[:-1], words.first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(packed, pa.binary())], names=["label", "words"])

    known = labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(SPARE)) != 0).orderBy(F.xxhash64("id"), "id", "label").limit(max_rows)
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("text is not null")
    some = rows.join(F.broadcast(chosen), "id").select("text", "label")
    found = sorted(some.mapInArrow(hashed, "label int, words binary").collect(), key=lambda r: (bytes(r["words"]), r["label"]))
    order = np.random.default_rng(0).permutation(len(found))
    texts = [np.frombuffer(found[i]["words"], dtype="<i4") for i in order]
    network = train_network(texts, np.array([found[i]["label"] for i in order], dtype=float))
    others = known.join(F.broadcast(chosen), "id", "left_anti")
    network.thresholds = language_thresholds(rows, others, network)
    return network


def score_toxicity(docs: DataFrame, network: Network, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` between 0 and 1, where 0.5 is the threshold of the text's language.

    Whole texts are scored. A null or empty text gets the score of a text without
    any telling word. A column of this name that ``docs`` already has is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        net, known = sent.value, function_word_hashes()
        for texts in batches:
            out = np.zeros(len(texts))
            for k, (score, language) in enumerate(judged(net, pa.array(texts, pa.large_string(), from_pandas=True), known)):
                cut = net.thresholds[language]
                out[k] = score / cut / 2 if score < cut else 0.5 + (score - cut) / (1 - cut) / 2
            yield pd.Series(out)

    return docs.withColumn("toxicity", scored(F.col(text)))
