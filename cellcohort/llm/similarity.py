"""Near duplicates by Jaccard similarity of word shingles, exactly and without a pair for every two copies.

Two sets that are similar enough share one of their first few shingles, whatever
order all shingles are put in. Several orders are used: the first one finds
candidates, and a candidate must also share a first shingle under each of the
others before the sets are compared. All orders put shingles of frequent passages
last, so that documents which only share such a passage seldom meet.

Equal sets count as one. Documents that meet on a shingle are first compared with a
single hub among them, which joins large groups of near copies by as many
comparisons as they have members. Only sets still in different groups are then
compared with one another, so no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcohort.llm.components import connected_components
from cellcohort.llm.words import NOT_BLANK, mix, sliced, split_words
from cellcohort.sources.staging import staged

#: Shingles are counted in so many buckets to tell frequent ones; slices of them are summed together.
LOAD_BITS, SLICES = 18, 256
#: Longs of a set's brief parity map: bit ``i`` says whether an odd number of shingles hash to ``i``.
PARITY = [f"odd{k}" for k in range(4)]
#: Bits of the wider maps that pairs are held against next; only sets above a size have the widest.
WIDE_BITS, LONG_SET, LONG_BITS = 1 << 10, 1_500, 1 << 14
MAPS = ("wide", "widest")
#: Rounds of comparing with a hub before the sets of different groups are compared.
HUB_ROUNDS = 2


@dataclass(frozen=True)
class Likeness:
    """Shingles of ``width`` words; texts are linked from ``percent`` per cent of Jaccard similarity."""

    width: int = 5
    percent: int = 80

    def prefix(self, n: int) -> int:
        """How many first shingles of a set of ``n`` must hold one of any similar set."""
        return n - (n * self.percent + 99) // 100 + 1


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; fewer words than ``width`` make one shingle."""
    words = split_words(texts, NOT_BLANK)
    runs = mix(words.hashes)
    for step in range(1, width):
        runs = mix(runs[: max(len(words.hashes) - step, 0)] + words.hashes[step:])
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        else:
            whole = np.zeros(min(b - a, 1), dtype=np.uint64)
            for k in range(a, b):
                whole = mix(words.hashes[k : k + 1]) if k == a else mix(whole + words.hashes[k : k + 1])
            yield whole


def shingle_loads(docs: DataFrame, width: int) -> np.ndarray:
    """How frequent the shingles of each hash bucket are over all documents, from 0 (ordinary) to 255."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(1 << LOAD_BITS, dtype=np.int64)
        for batch in sliced(batches, "text"):
            for own in shingle_sets(batch.column("text"), width):
                np.add.at(held, (own >> np.uint64(64 - LOAD_BITS)).astype(np.int64), 1)
        yield pa.RecordBatch.from_pydict({"slice": np.arange(SLICES), "held": [x.astype("<i8").tobytes() for x in np.split(held, SLICES)]})

    def total(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"slice": [key[0]], "held": [sum(np.frombuffer(x, "<i8") for x in parts["held"]).tobytes()]})

    rows = docs.select("text").mapInArrow(count, "slice long, held binary").groupBy("slice").applyInPandas(total, "slice long, held binary")
    loads = np.zeros((SLICES, (1 << LOAD_BITS) // SLICES))
    for r in rows.collect():
        loads[r["slice"]] = np.frombuffer(r["held"], "<i8")
    usual = loads.mean()
    return np.clip((loads.ravel() - usual) / (0.1 * usual + 3 * usual**0.5 + 2), 0, 255).astype(np.uint8)


def first_shingles(own: np.ndarray, loads: np.ndarray, order: int, size: int) -> np.ndarray:
    """The first ``size`` shingles of a set under one of the global orders."""
    rank = loads[(own >> np.uint64(64 - LOAD_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(56)
    rank |= mix(own, order + 1) >> np.uint64(8)
    return own[np.argsort(rank)[:size]]


def parity_bits(own: np.ndarray, bits: int = 64 * len(PARITY)) -> np.ndarray:
    """One bit per hash value below ``bits``, set where an odd number of shingles fall.

    Two sets differ by at least as many shingles as their bits do.
    """
    odd = np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def near_duplicates(docs: DataFrame, likeness: Likeness = Likeness(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Texts are lower-cased (A-Z) and split at white space. A null or blank text has no
    shingle and is linked with nothing. Rows that repeat an id count as one document,
    linked by any of their texts; a row without id is reported with its text's group.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    spark = docs.sparkSession
    loads = spark.sparkContext.broadcast(shingle_loads(rows, likeness.width))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            n, one, two, first, odd, wide, widest = [], [], [], [], [], [], []
            for own in shingle_sets(batch.column("text"), likeness.width):
                n.append(len(own))
                one.append(np.bitwise_xor.reduce(mix(own, 101)) if len(own) else 0)
                two.append(mix(own, 102).sum() if len(own) else 0)
                first.append(first_shingles(own, loads.value, 0, likeness.prefix(len(own)) if len(own) else 0).view(np.int64))
                odd.append(parity_bits(own))
                wide.append(parity_bits(own, WIDE_BITS))
                widest.append(parity_bits(own, LONG_BITS) if len(own) > LONG_SET else [])
            as_long = lambda x: pa.array(np.array(x, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), as_long(one), as_long(two), *[pa.array(x, pa.list_(pa.int64())) for x in (first, wide, widest)], *map(pa.array, np.array(odd).reshape(-1, len(PARITY)).T)],
                names=["id", "n", "mark", "check", "first", *MAPS, *PARITY],
            )

    signed = staged(rows.mapInArrow(sign, "id long, n long, mark long, check long, first array<long>, wide array<long>, widest array<long>, " + ", ".join(f"{c} long" for c in PARITY)))
    same = ["n", "mark", "check"]
    sets = staged(signed.where("n > 0").groupBy(*same).agg(F.min("id").alias("id"), F.min_by("first", "id").alias("first"), *[F.min(c).alias(c) for c in (*MAPS, *PARITY)]))
    met = staged(shared_tokens(sets.select("id", F.explode("first").alias("token"))))

    marks = sets.select("id", "n", *PARITY)
    groups, links = None, None
    for turn in range(HUB_ROUNDS + 1):
        grouped = met.withColumn("part", F.col("id")) if groups is None else still_apart(met, groups)
        pairs = pairs_with_hub(grouped, marks, turn, likeness) if turn < HUB_ROUNDS else pairs_across(grouped, marks, likeness)
        for wider in MAPS:
            pairs = widely_plausible(staged(pairs), sets.select("id", "n", F.col(wider).alias("map")), likeness)
        found = similar(rows, staged(pairs), likeness, loads)
        links = staged(found if links is None else links.union(found))
        groups = connected_components(links)

    ids = sets.select(*same, "id").join(groups.withColumnRenamed("member", "id"), "id", "left")
    ids = ids.select(*same, F.coalesce("root", "id").alias("component_id"))
    out = signed.drop("first", *MAPS, *PARITY).join(ids, same, "left")
    return out.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def shared_tokens(tokens: DataFrame) -> DataFrame:
    """Rows of ``tokens`` whose token another row has as well."""
    several = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("token")
    return tokens.join(several, "token", "left_semi")


def still_apart(met: DataFrame, groups: DataFrame) -> DataFrame:
    """Token rows with their id's group so far as ``part``, where a token's rows are not all in one.

    ``main`` marks the rows in the token's most frequent group.
    """
    grouped = met.join(groups.withColumnRenamed("member", "id"), "id", "left").select("token", "id", F.coalesce("root", "id").alias("part"))
    sizes = grouped.groupBy("token", "part").agg(F.count(F.lit(1)).alias("_n"))
    apart = sizes.groupBy("token").agg(F.max_by("part", F.struct("_n", "part")).alias("_main"), F.count(F.lit(1)).alias("_parts")).where("_parts > 1")
    return staged(grouped.join(apart, "token").select("token", "id", "part", (F.col("part") == F.col("_main")).alias("main")))


def plausible(a: str, b: str, likeness: Likeness) -> Column:
    """Whether the sizes and parity bits of two structs leave room for a link."""
    na, nb = F.col(f"{a}.n"), F.col(f"{b}.n")
    apart = sum((F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in PARITY), F.lit(0))
    sized = F.least(na, nb) * 100 >= F.greatest(na, nb) * likeness.percent
    return sized & (apart * (100 + likeness.percent) <= (na + nb) * (100 - likeness.percent))


def widely_plausible(pairs: DataFrame, maps: DataFrame, likeness: Likeness) -> DataFrame:
    """``pairs`` without those whose parity maps rule out a link; a missing map rules out nothing."""
    maps = maps.where(F.size("map") > 0).join(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id", "left_semi")
    of = lambda x: maps.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("map").alias(f"map_{x}"))
    both = pairs.join(of("a"), "a", "left").join(of("b"), "b", "left")
    apart = F.aggregate(F.zip_with("map_a", "map_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    fits = apart * (100 + likeness.percent) <= (F.col("n_a") + F.col("n_b")) * (100 - likeness.percent)
    return both.where(F.coalesce(fits, F.lit(True))).select("a", "b")


def pairs_with_hub(grouped: DataFrame, marks: DataFrame, turn: int, likeness: Likeness) -> DataFrame:
    """Each token's rows paired with one of them, after the first turn another one for every token."""
    hub = F.min_by(F.struct("id", "part"), F.xxhash64("id", "token") if turn else F.col("id"))
    hubs = grouped.groupBy("token").agg(hub.alias("hub"))
    pairs = grouped.join(hubs, "token").where("part <> hub.part").select(F.col("hub.id").alias("a"), F.col("id").alias("b")).distinct()
    of = lambda x: marks.select(F.col("id").alias(x), F.struct("n", *PARITY).alias(f"of_{x}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").where(plausible("of_a", "of_b", likeness)).select("a", "b")


def pairs_across(grouped: DataFrame, marks: DataFrame, likeness: Likeness) -> DataFrame:
    """All plausible pairs of ids that share a token and are in different groups.

    Rows of a token's most frequent group only meet the other ones, never each other.
    """
    marked = grouped.join(marks, "id")
    row = F.struct("id", "part", "main", "n", *PARITY)
    others, everyone = marked.where("not main").select("token", row.alias("a")), marked.select("token", row.alias("b"))
    once = F.expr("a.part <> b.part and (b.main or a.id < b.id)")
    met = others.join(everyone, (others["token"] == everyone["token"]) & once & plausible("a", "b", likeness))
    return met.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def similar(rows: DataFrame, pairs: DataFrame, likeness: Likeness, loads) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) that are linked: they share first shingles under every other order, and enough in all."""

    def detail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            sets = [*shingle_sets(batch.column("text"), likeness.width)]
            first = [[first_shingles(own, loads.value, order, likeness.prefix(len(own)) if len(own) else 0) for own in sets] for order in (1, 2)]
            arrays = [pa.array([x.view(np.int64) for x in column], pa.list_(pa.int64())) for column in (*first, sets)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *arrays], names=["id", "second", "third", "own"])

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = staged(rows.join(wanted, "id", "left_semi").mapInArrow(detail, "id long, second array<long>, third array<long>, own array<long>"))
    a, b = (sets.select(F.col("id").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in sets.columns[1:]]) for x in "ab")
    met = pairs.join(a, "a").join(b, "b").where(F.arrays_overlap("second_a", "second_b") & F.arrays_overlap("third_a", "third_b"))
    both, either = F.size(F.array_intersect("own_a", "own_b")), F.size("own_a") + F.size("own_b")
    return met.where(both * 100 >= (either - both) * likeness.percent).select("a", "b")
