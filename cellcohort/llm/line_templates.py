"""Removal of recurring lines by a log-template tree of fixed depth.

A line's leaf in the tree is given by its number of words and its leading words,
with letter case (A-Z) ignored and any word that holds a digit generalised (after
He et al., 2017). Words are compared by 64-bit hashes. In a leaf that several
documents reach, a word that most lines have at its place belongs to the template;
the other places are variable fields. A line recurs when it fits its leaf's template
and its fields hold only numbers or words that recur at that place themselves, or when
its generalised words are those of lines in several other documents. Only literal
words speak for a template: a line with few of them, such as a row of numbers, recurs
only where its exact text does. A long line recurs as soon as a second document has it
word for word.

Each template stays in the document with the smallest id that has it and is dropped
everywhere else. Other documents then lose only what stands there too, but for
numbers and for field values that several documents share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcohort.llm.words import NOT_BLANK, mix, sliced, split_words
from cellcohort.sources.staging import staged

LEADING_WORDS = 3
#: Documents that must share a template before it is dropped.
LEAST_DOCUMENTS = 5
#: Share of a leaf's lines that must agree on a word for it to be part of the template.
AGREEMENT = 0.7
#: Share of a line's words that must belong to the template.
FIXED = 0.8
#: A line of so many words is never repeated by chance, so a second document is enough.
LONG_LINE = 25
#: Leaves that are sent to every executor instead of moving all lines to them.
BROADCAST_LEAVES = 500_000


def generalised(lines: DataFrame, with_words: bool = False) -> DataFrame:
    """Each line that is not blank with its ``leaf`` in the tree, the hash of its ``whole`` generalised words and its ``size``.

    ``lines`` holds ``id``, ``line_hash`` and ``line``. ``with_words`` adds the
    generalised words themselves, 0 standing for one that holds a digit. A line with
    too few literal words for a template has a leaf of its own, shared by equal lines only.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "line"):
            found = split_words(batch.column("line"), NOT_BLANK)
            words, n = found.hashes, np.diff(found.first)
            digits = np.flatnonzero((found.data >= ord("0")) & (found.data <= ord("9")))
            place_of = np.searchsorted(found.starts, digits, "right") - 1
            holding = place_of[(place_of >= 0) & (digits < np.append(found.ends, 0)[place_of])]
            words[holding] = 0
            place = np.arange(len(words)) - np.repeat(found.first[:-1], n)
            placed = mix(words + mix(place))
            used = n > 0
            first = found.first[:-1][used]
            total = lambda x: np.add.reduceat(x, first) if len(first) else x[:0]
            own = n[used].astype(np.uint64)
            leaf = mix(total(np.where(place < LEADING_WORDS, placed, np.uint64(0))) + own, 1)
            whole = mix(total(placed) + own, 2)
            line_hash = batch.column("line_hash").filter(pa.array(used))
            telling = total((words != 0).astype(np.int64)) >= own * FIXED
            exact = mix(line_hash.to_numpy().view(np.uint64), 3)
            columns = {
                "id": batch.column("id").filter(pa.array(used)),
                "line_hash": line_hash,
                "leaf": pa.array(np.where(telling, leaf, exact).view(np.int64)),
                "whole": pa.array(np.where(telling, whole, exact).view(np.int64)),
                "size": pa.array(n[used].astype(np.int32)),
            }
            if with_words:
                columns["words"] = pa.ListArray.from_arrays(pa.array(np.append(first, len(words)).astype(np.int32)), pa.array(words.view(np.int64)))
            yield pa.RecordBatch.from_pydict(columns)

    id_type = lines.schema["id"].dataType.simpleString()
    return lines.mapInArrow(parse, f"id {id_type}, line_hash long, leaf long, whole long, size int" + ", words array<long>" * with_words)


def drop_recurring_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``docs`` with recurring lines cut out of ``text`` and counted in ``n_dropped``.

    Lines end at line feeds. Blank lines never recur, a null text stays null, and a
    text whose lines all go is left empty. Rows that repeat an id count as one
    document and lose the same lines. A row without an id keeps its text.
    A column named ``n_dropped`` that ``docs`` already has is replaced.
    """
    docs = docs.drop("n_dropped")
    lines = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(F.col(key).alias("id"), F.explode(F.split(text, "\n")).alias("line"))
    lines = lines.select("id", F.xxhash64("line").alias("line_hash"), "line")

    places = staged(generalised(lines).distinct())
    reached = staged(several_documents(places, "leaf", least))
    reached = F.broadcast(reached) if reached.count() <= BROADCAST_LEAVES else reached
    in_reached = generalised(lines, with_words=True).join(reached, "leaf", "left_semi")
    shared = staged(in_reached.groupBy("leaf", "whole").agg(F.first("words").alias("words"), F.count_distinct("id").alias("n")))

    recurring = shared.select("whole", "n").join(fitting_lines(shared, least), "whole", "left").where((F.col("n") >= least) | F.col("template_id").isNotNull())
    recurring = recurring.groupBy("whole").agg(F.coalesce(F.min("template_id"), "whole").alias("template_id"))
    repeated = several_documents(places.where(F.col("size") >= LONG_LINE), "line_hash", 2).withColumn("_repeated", F.col("line_hash"))

    found = places.join(recurring, "whole", "left").join(repeated, "line_hash", "left")
    found = found.withColumn("template_id", F.coalesce("template_id", "_repeated")).where("template_id is not null")
    keepers = found.groupBy("template_id").agg(F.min("id").alias("keeper"))
    dropped = found.join(keepers, "template_id").where("id <> keeper").groupBy("id").agg(F.collect_set("line_hash").alias("_gone"))

    own = F.split(text, "\n")
    kept = F.when(F.col("_gone").isNull(), own).otherwise(F.filter(own, lambda x: ~F.array_contains("_gone", F.xxhash64(x))))
    joined = docs.join(dropped.withColumnRenamed("id", "_id"), F.col(key) == F.col("_id"), "left").withColumn("_kept", kept)
    n_dropped = F.coalesce(F.size(own) - F.size("_kept"), F.lit(0)).alias("n_dropped")
    return joined.select(*[F.array_join("_kept", "\n").alias(c) if c == text else F.col(c) for c in docs.columns], n_dropped)


def several_documents(places: DataFrame, by: str, least: int) -> DataFrame:
    """Values of ``by`` that occur in at least ``least`` documents."""
    return places.select(by, "id").distinct().groupBy(by).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least).select(by)


def fitting_lines(shared: DataFrame, least: int) -> DataFrame:
    """The ``whole`` hash of lines that fit the template of their leaf, which is their ``template_id``.

    ``shared`` has one row per distinct generalised line with its number of documents
    ``n``. Every word must be a number or recur at its place in ``least`` documents, and
    enough words must be those that most of the leaf's lines have there.
    """
    words = shared.select("leaf", "whole", "n", F.posexplode("words").alias("place", "word"))
    common = words.groupBy("leaf", "place", "word").agg(F.sum("n").alias("_held")).where((F.col("_held") >= least) | (F.col("word") == 0))
    lines = shared.groupBy("leaf").agg(F.sum("n").alias("_lines"))
    common = common.join(lines, "leaf").select("leaf", "place", "word", ((F.col("_held") >= F.col("_lines") * AGREEMENT) & (F.col("word") != 0)).alias("_fixed"))
    found = words.join(common, ["leaf", "place", "word"]).groupBy("leaf", "whole").agg(F.count(F.lit(1)).alias("_common"), F.count_if("_fixed").alias("_fixed"))
    sizes = shared.select("leaf", "whole", F.size("words").alias("_size"))
    fits = (F.col("_common") == F.col("_size")) & (F.col("_fixed") >= F.col("_size") * FIXED)
    return found.join(sizes, ["leaf", "whole"]).where(fits).select("whole", F.col("leaf").alias("template_id"))
