"""The two-arm rank test in every subgroup of every group, from one sort of the values.

To test each subgroup by itself, a row would be copied into all subgroups that hold it
and each copy ranked. Here a row stays one. Rows are dealt into buckets of neighbouring
values of their group; a task sorts a bucket and counts for all subgroups at once how
many pairs have the first arm above the second. Pairs from two buckets need only
the subgroup's sizes in each.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcohort.functions.exact import exact_p_or_null
from cellcohort.functions.stats import normal_two_sided_p
from cellcohort.operators.ranks import value_histogram, with_buckets
from cellcohort.study import RESPONDER_ARMS

#: Buckets of a group's values. A task holds the same bucket of all groups; they only balance work.
BUCKETS = 1024


def subgroup_pairs(label: np.ndarray, value: np.ndarray, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Per label: weights ``a`` and ``b``, twice the pairs with a over b (ties as one) and the tie term."""
    order = np.lexsort((value, label))
    label, value, a, b = label[order], value[order], a[order], b[order]
    start = np.flatnonzero(np.r_[True, (label[1:] != label[:-1]) | (value[1:] != value[:-1])])
    label, a, b = label[start], np.add.reduceat(a, start), np.add.reduceat(b, start)
    own = np.flatnonzero(np.r_[True, label[1:] != label[:-1]])
    before = np.cumsum(b) - b
    below = before - np.repeat(before[own], np.diff(np.r_[own, len(label)]))
    t = (a + b).astype("float64")
    sums = {"a": a, "b": b, "two_u": a * (2 * below + b), "tie_term": t * t * t - t}
    return pd.DataFrame({"label": label[own], **{name: np.add.reduceat(x, own) for name, x in sums.items()}})


def compare_subgroups(
    df: DataFrame, keys: Sequence[str], parts: Sequence[str], arm: str, value: str, arms: tuple[str, str] = RESPONDER_ARMS
) -> DataFrame:
    """The rank test of ``value`` in each group of ``keys`` and its subgroups by any choice of ``parts``.

    A part that a subgroup spans is null; rows with a null part count only in subgroups
    that span it. Columns: keys, parts, ``n1``, ``n2``, ``u`` and ``p_value``, for
    subgroups with values in both arms. Null values are left out.
    """
    keys, parts = list(keys), list(parts)
    first, second = arms
    rows = df.where(F.col(value).isNotNull() & F.col(arm).isin(first, second))
    hist = value_histogram(rows, [*keys, *parts], value, {"a": F.col(arm) == first, "b": F.col(arm) == second})
    chosen = [set(c) for n in range(len(parts) + 1) for c in combinations(parts, n)]

    columns = [*keys, *parts]
    types = {c: hist.schema[c].dataType.simpleString() for c in columns}

    def count(bucket: pd.DataFrame) -> pd.DataFrame:
        codes, texts = zip(*[pd.factorize(bucket[c], use_na_sentinel=c in parts) for c in columns])
        v, a, b = (bucket[c].to_numpy() for c in (value, "a", "b"))
        found = []
        for choice in chosen:
            label, held = np.zeros(len(bucket), "int64"), np.ones(len(bucket), bool)
            for c, code, known in zip(columns, codes, texts):
                if c in keys or c in choice:
                    label = label * max(len(known), 1) + code
                    held &= code >= 0
            if not held.any():
                continue
            sums = subgroup_pairs(label[held], v[held], a[held], b[held])
            rest = sums.pop("label").to_numpy()
            for c, known in reversed(list(zip(columns, texts))):
                if c in keys or c in choice:
                    sums[c] = np.asarray(known, dtype=object)[rest % len(known)]
                    rest = rest // len(known)
                else:
                    sums[c] = pd.Series(None, index=sums.index, dtype=object)
            found.append(sums)
        out = pd.concat(found).assign(_bucket=bucket["_bucket"].iloc[0])
        for c in columns:
            if types[c] in ("int", "bigint"):
                out[c] = out[c].astype("Int64")
        return out[[*columns, "_bucket", "a", "b", "two_u", "tie_term"]]

    schema = ", ".join([*[f"`{c}` {t}" for c, t in types.items()], "_bucket int, a long, b long, two_u long, tie_term double"])
    counted = with_buckets(hist, keys, value, BUCKETS).groupBy("_bucket").applyInPandas(count, schema)

    earlier = Window.partitionBy(*keys, *parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("b").over(earlier), F.lit(0))
    two_u = F.col("two_u").cast("decimal(38,0)") + F.col("a").cast("decimal(18,0)") * (2 * below).cast("decimal(19,0)")
    sums = counted.withColumn("two_u", two_u).groupBy(*keys, *parts).agg(
        F.sum("a").alias("n1"), F.sum("b").alias("n2"), (F.sum("two_u") / 2).cast("double").alias("u"), F.sum("tie_term").alias("tie_term")
    )
    tests = sums.where("n1 > 0 and n2 > 0")
    numbers = [F.col(c) for c in ("n1", "n2", "u", "tie_term")]
    return tests.select(*keys, *parts, "n1", "n2", "u", F.coalesce(exact_p_or_null(*numbers, any_size=False), normal_two_sided_p(*numbers)).alias("p_value"))
