"""How far one arm's values lie above another's: the middle of all pair differences.

Two arms of a billion values have more pairs than can be formed, but the pairs whose
difference is at most ``d`` can be counted from sorted values. So a difference of a
given rank is found by narrowing the interval it must lie in:

1. Values are whole numbers of their last decimal place and are counted by value.
2. Their counts in wide bins, some hundred for a percentage, narrow each difference
   down to two bins on the driver.
3. Only values whose bins lie that far apart can still decide. Spark pairs up those
   bins and counts for 64 limits at once, until one difference is left.

A task holds four bins at most, and a value that many rows share is one entry.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcohort.sources.staging import staged

#: Width of a bin in units of the last decimal place.
BIN = 1 << 17
#: Limits counted in one pass.
LIMITS = 64
#: Bits of a count multiplied at once, so that sums over a bin stay below 2**63.
PART = 22


def exact_dot(a: np.ndarray, b: np.ndarray) -> int:
    """The sum of products of two columns of counts below 2**44, exact beyond 64 bits."""
    low = (1 << PART) - 1
    halves = [((v & low), v >> PART) for v in (a, b)]
    return sum(int(x @ y) << (PART * (i + j)) for i, x in enumerate(halves[0]) for j, y in enumerate(halves[1]))


def pairs_within(x: np.ndarray, nx: np.ndarray, y: np.ndarray, ny: np.ndarray, limits: Iterable[int]) -> list[int]:
    """For each limit, how many pairs have ``x - y`` at or below it; ``nx`` and ``ny`` count equal values."""
    order = np.argsort(x)  # values in order are looked up several times faster
    x, nx = x[order], nx[order]
    order = np.argsort(y)
    y, from_here = y[order], np.append(np.cumsum(ny[order][::-1])[::-1], 0)
    return [exact_dot(nx, from_here[np.searchsorted(y, x - d)]) for d in limits]


class Search:
    """The difference of one rank (from 1) in one group, known to lie in ``low`` to ``high``, both included."""

    def __init__(self, bins: pd.DataFrame, rank: int):
        self.rank = rank
        columns = [bins[c].to_numpy() for c in ("bin", "n1", "bin", "n2")]
        least, most = int(bins["bin"].min() - bins["bin"].max()), int(bins["bin"].max() - bins["bin"].min())
        while least < most:
            middle = (least + most) // 2
            least, most = (least, middle) if pairs_within(*columns, [middle])[0] >= rank else (middle + 1, most)
        self.apart = least
        self.below = pairs_within(*columns, [least - 2])[0]
        self.low, self.high = (least - 1) * BIN, (least + 1) * BIN - 1

    def limits(self) -> list[int]:
        step = -(-(self.high - self.low + 1) // LIMITS)
        return list(range(self.low + step - 1, self.high, step))

    def narrow(self, counts: Sequence[int]) -> None:
        """Keep the part between the last limit with too few pairs and the first with enough."""
        for limit, n in zip(self.limits(), counts):
            if self.below + n >= self.rank:
                self.high = limit
                return
            self.low = limit + 1


def differences_at(hist: DataFrame, searches: list[Search], groups: list[int]) -> list[int]:
    """The difference each search is after, over rows of ``_group``, ``unit``, ``n1`` and ``n2``."""
    spark = hist.sparkSession
    # Ranks of a group that fall between bins equally far apart, as those near the median do, share their rows.
    places = [(g, s.apart) for s, g in zip(searches, groups)]
    shared = {place: i for i, place in enumerate(dict.fromkeys(places))}
    asked = spark.createDataFrame([(i, *place) for place, i in shared.items()], "pairing int, _group int, apart long")
    rows = hist.join(F.broadcast(asked), "_group").withColumn("bin", F.floor(F.col("unit") / BIN))
    first = rows.where("n1 > 0").select("pairing", "bin", "unit", "n1", F.lit(0).cast("long").alias("n2"))
    near = F.explode(F.array(*[F.col("bin") + F.col("apart") + i for i in (-1, 0, 1)]))
    second = rows.where("n2 > 0").select("pairing", near.alias("bin"), "unit", F.lit(0).cast("long").alias("n1"), "n2")
    rows = staged(first.unionByName(second))

    while any(s.low < s.high for s in searches):
        open_searches = [(shared[place], s) for s, place in zip(searches, places) if s.low < s.high]
        limits: dict[int, list[int]] = {}
        for i, s in open_searches:
            limits[i] = sorted({*limits.get(i, []), *s.limits()})

        def count(group: pd.DataFrame) -> pd.DataFrame:
            pairing = int(group["pairing"].iloc[0])
            x, y = group[group["n1"] > 0], group[group["n2"] > 0]
            counts = pairs_within(x["unit"].to_numpy(), x["n1"].to_numpy(), y["unit"].to_numpy(), y["n2"].to_numpy(), limits[pairing])
            return pd.DataFrame({"pairing": pairing, "upto": limits[pairing], "n": [Decimal(n) for n in counts]})

        counted = rows.where(F.col("pairing").isin(*limits)).groupBy("pairing", "bin").applyInPandas(count, "pairing int, upto long, n decimal(38,0)")
        found = {(r["pairing"], r["upto"]): int(r["n"]) for r in counted.groupBy("pairing", "upto").agg(F.sum("n").alias("n")).collect()}
        for i, s in open_searches:
            s.narrow([found.get((i, limit), 0) for limit in s.limits()])
    return [s.low for s in searches]


def arm_shift(df: DataFrame, keys: Sequence[str], arm: str, value: str, arms: tuple[str, str], places: int = 6, z: float = 1.959964) -> DataFrame:
    """One row per group of ``keys``: values ``n1`` and ``n2`` per arm, ``shift``, ``ci_low`` and ``ci_high``.

    The shift is the median of all differences between a value of the first arm and one
    of the second. The interval runs from the ``c``-th smallest to the ``c``-th largest
    difference, where ``z`` standard errors of the rank sum set ``c``; it is null where
    ``c`` is below 1. All three are null for an empty arm. Null values and other arms
    are left out. Values are taken at ``places`` decimals. Groups must be few and their
    values of a limited range, like percentages: the driver keeps each group's bins.
    """
    keys = list(keys)
    unit = F.round(F.col(value).cast("double") * 10**places).cast("long")
    rows = df.where(F.col(value).isNotNull() & F.col(arm).isin(*arms)).withColumn("unit", unit)
    hist = staged(rows.groupBy(*keys, "unit").agg(*[F.count_if(F.col(arm) == a).alias(f"n{i}") for i, a in enumerate(arms, 1)]))
    bins = hist.groupBy(*keys, F.floor(F.col("unit") / BIN).alias("bin")).agg(F.sum("n1").alias("n1"), F.sum("n2").alias("n2"))

    sizes, searches, groups, wanted = [], [], [], []
    for r in bins.groupBy(*keys).agg(F.collect_list(F.struct("bin", "n1", "n2")).alias("bins")).collect():
        own = pd.DataFrame([b.asDict() for b in r["bins"]])
        n1, n2 = int(own["n1"].sum()), int(own["n2"].sum())
        pairs = n1 * n2
        c = math.floor(pairs / 2 - z * math.sqrt(pairs * (n1 + n2 + 1) / 12))
        ranks = [(pairs + 1) // 2, pairs // 2 + 1] + ([c, pairs - c + 1] if c >= 1 else []) if pairs else []
        wanted.append(range(len(searches), len(searches) + len(ranks)))
        searches += [Search(own, rank) for rank in ranks]
        groups += [len(sizes)] * len(ranks)
        sizes.append((*[r[k] for k in keys], n1, n2))

    types = [f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys]
    numbered = df.sparkSession.createDataFrame([(*s[: len(keys)], i) for i, s in enumerate(sizes)], ", ".join([*types, "_group int"]))
    renamed = numbered.toDF(*[f"_k{i}" for i in range(len(keys))], "_group")
    same = [hist[k].eqNullSafe(renamed[f"_k{i}"]) for i, k in enumerate(keys)]
    at = differences_at(hist.join(F.broadcast(renamed), same).select("_group", "unit", "n1", "n2"), searches, groups) if searches else []

    found = []
    for size, own in zip(sizes, wanted):
        middle = [at[i] for i in own[:2]]
        ends = [at[i] / 10**places for i in own[2:]] or [None, None]
        found.append((*size, sum(middle) / (2 * 10**places) if middle else None, *ends))
    return df.sparkSession.createDataFrame(found, ", ".join([*types, "n1 long, n2 long, shift double, ci_low double, ci_high double"]))
