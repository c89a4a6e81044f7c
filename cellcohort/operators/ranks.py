"""Distributed ranks and exact quantiles over value histograms.

Rank statistics need, for every value of a group, how many values of the group
are smaller. A window partitioned by the group alone would send each group
through one task, and a study has only a handful of populations. Instead:

1. Aggregate the rows to a histogram: one row per (group, value) with a weight
   per arm. Partial aggregation collapses repeated values map-side.
2. Cut each group's distinct values into ``buckets`` buckets at approximate
   quantiles (``percentile_approx``, a mergeable sketch built map-side), so
   every bucket holds about the same number of distinct values whatever their
   distribution. A row finds its bucket by a binary search over the cut
   points, written as native expressions. Bucket totals form a small table; a
   running sum over it gives each bucket the weight of all smaller buckets.
3. A running sum within each (group, bucket) adds the smaller values of the
   same bucket. Those windows are many and of even size, so they spread over
   the cluster.

Buckets only balance the work; results never depend on them, since a bucket
is a non-decreasing function of the value. Repeated values are one histogram
row, so a value held by a third of all rows costs one row. Exact quantiles
read the same cumulative weights: the value at zero-based position ``j`` is
the one whose row covers ``below <= j < below + weight``.

The histogram feeds several aggregates and joins, so it is written once to the
cluster's shared storage. So are the cut points: approximate cuts can differ between
two computations, and bucket totals and ranks must see the same ones. Cut points and
bucket totals are short tables; as Spark knows the size of written ones, it sends them
to the histogram's rows instead of moving those rows for every join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellcohort.sources.staging import staged

DEFAULT_BUCKETS = 1024


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` with NULL equal to NULL, keeping the left key columns.

    At least one key is required; to treat a whole table as one group, add a
    constant key column to it.
    """
    if not keys:
        raise ValueError("join_on_keys needs at least one key column")
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def value_histogram(df: DataFrame, keys: Sequence[str], value: str, weights: dict[str, Column]) -> DataFrame:
    """One row per (keys, value) with each weight counted: ``weights`` maps a name to a row condition.

    The result is staged (see :func:`staged`) because every rank statistic
    reads it more than once.
    """
    aggs = [F.count_if(cond).alias(name) for name, cond in weights.items()]
    return staged(df.groupBy(*keys, value).agg(*aggs))


def count_cuts_at_or_below(df: DataFrame, cuts: str, length: int, v: Column, out: str) -> DataFrame:
    """``df`` with ``out``: how many of the sorted array ``cuts`` (at most ``length`` long) are ``<= v``.

    A binary search of ``log2(length)`` steps, each its own projection over the
    previous position so the expression stays linear in size. A position past
    the end of a shorter array reads NULL and so never moves the search.
    """
    df = df.withColumn(out, F.lit(0))
    step = 1 << max(length.bit_length() - 1, 0)
    while step and length:
        nxt = F.col(out) + step
        df = df.withColumn(out, F.when(F.try_element_at(F.col(cuts), nxt) <= v, nxt).otherwise(F.col(out)))
        step >>= 1
    return df


def with_buckets(h: DataFrame, keys: Sequence[str], value: str, buckets: int) -> DataFrame:
    """``h`` (non-NULL values) with ``_bucket`` in ``[0, buckets)``, non-decreasing in the value per group.

    The cut points are ``buckets - 1`` approximate quantiles of the group's
    distinct values; a value's bucket is the number of cuts not above it. The
    search runs in two levels so no row carries the whole cut list: every
    ``fan``-th cut picks a coarse bucket, then the cuts inside that coarse
    bucket, joined on (group, coarse bucket), pick the final one. Both cut
    tables hold one short row per group or per (group, coarse bucket), so they
    are small next to the histogram.
    """
    n = buckets - 1
    if n < 1:
        return h.withColumn("_bucket", F.lit(0))
    v = F.col(value).cast("double")
    fractions = [i / buckets for i in range(1, buckets)]
    cuts = staged(h.groupBy(*keys).agg(F.percentile_approx(v, fractions, 2 * buckets).alias("_cuts")))
    fan = 1 << max(buckets.bit_length() // 2, 1)
    coarse_n = n // fan
    coarse = cuts.select(
        *keys,
        F.transform(F.sequence(F.lit(1), F.lit(max(coarse_n, 1))), lambda i: F.element_at("_cuts", i * fan))
        .alias("_coarse_cuts"),
    )
    if coarse_n == 0:
        coarse = coarse.withColumn("_coarse_cuts", F.slice("_coarse_cuts", 1, 0))
    fine = cuts.select(*keys, F.posexplode(F.sequence(F.lit(0), F.lit(coarse_n))).alias("_coarse", "_unused"), "_cuts")
    fine = fine.select(*keys, "_coarse", F.slice("_cuts", F.col("_coarse") * fan + 1, fan - 1).alias("_fine_cuts"))

    out = count_cuts_at_or_below(join_on_keys(h, coarse, keys), "_coarse_cuts", coarse_n, v, "_coarse")
    out = join_on_keys(out.drop("_coarse_cuts"), fine, [*keys, "_coarse"])
    out = count_cuts_at_or_below(out, "_fine_cuts", fan - 1, v, "_fine")
    return out.withColumn("_bucket", F.col("_coarse") * fan + F.col("_fine")).drop("_coarse", "_fine", "_fine_cuts")


def ranked_histogram(
    hist: DataFrame,
    keys: Sequence[str],
    value: str,
    weights: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Non-NULL histogram rows with ``below_<w>`` and ``total_<w>`` for each weight.

    ``below_<w>`` is the weight of the group's strictly smaller values and
    ``total_<w>`` the group's whole weight.
    """
    h = with_buckets(hist.where(F.col(value).isNotNull()), keys, value, buckets)

    totals = h.groupBy(*keys, "_bucket").agg(*[F.sum(w).alias(f"_bt_{w}") for w in weights])
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = totals.select(
        *keys,
        "_bucket",
        *[F.coalesce(F.sum(f"_bt_{w}").over(before), F.lit(0)).alias(f"_off_{w}") for w in weights],
        *[F.sum(f"_bt_{w}").over(whole).alias(f"total_{w}") for w in weights],
    )
    within = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    h = h.select(*keys, value, "_bucket", *weights, *[F.coalesce(F.sum(w).over(within), F.lit(0)).alias(f"_in_{w}") for w in weights])
    h = join_on_keys(h, staged(offsets), list(keys) + ["_bucket"])
    return h.select(
        *keys,
        value,
        *weights,
        *[(F.col(f"_off_{w}") + F.col(f"_in_{w}")).alias(f"below_{w}") for w in weights],
        *[F.col(f"total_{w}") for w in weights],
    )


def value_at(value: str, below: str, weight: str, position: Column) -> Column:
    """Aggregate: the value covering zero-based ``position`` in a ranked histogram."""
    covers = (F.col(below) <= position) & (position < F.col(below) + F.col(weight))
    return F.min(F.when(covers, F.col(value).cast("double")))


def quantile(value: str, below: str, weight: str, total: str, q: float) -> Column:
    """Aggregate: linearly interpolated quantile ``q`` of a ranked histogram group.

    The position is ``h = (n - 1) * q``; the result lies between the values at
    ``floor(h)`` and ``ceil(h)``, interpolated from whichever end is nearer.
    """
    h = (F.col(total) - 1) * F.lit(q)
    a = value_at(value, below, weight, F.floor(h))
    b = value_at(value, below, weight, F.ceil(h))
    t = F.max(h - F.floor(h))
    return F.when(t >= 0.5, b - (b - a) * (F.lit(1.0) - t)).otherwise(a + (b - a) * t)


def median(value: str, below: str, weight: str, total: str) -> Column:
    """Aggregate: exact median, the midpoint of the two middle values for an even count."""
    a = value_at(value, below, weight, F.floor((F.col(total) - 1) / 2))
    b = value_at(value, below, weight, F.ceil((F.col(total) - 1) / 2))
    return (a + b) / 2.0


def pooled_midranks(rows: DataFrame, keys: Sequence[str], value: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Every row with a non-NULL value gets ``midrank``: its tie-averaged rank in its group.

    The rank is 1 plus the number of smaller values plus ``(t - 1) / 2`` for
    ``t`` equal values, so a group's midranks sum to ``N (N + 1) / 2``.
    """
    vals = rows.where(F.col(value).isNotNull())
    hist = value_histogram(vals, keys, value, {"w": F.lit(True)})
    ranked = ranked_histogram(hist, keys, value, ["w"], buckets)
    ranks = ranked.select(*keys, value, (F.col("below_w") + (F.col("w") + 1) / 2.0).alias("midrank"))
    return join_on_keys(vals, ranks, list(keys) + [value])


def value_summary(df: DataFrame, keys: Sequence[str], value: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per group: ``n`` rows (NULL values included), ``n_values``, ``mean`` and exact ``median``.

    Mean and median skip NULLs and are NULL for a group without values.
    """
    keys = list(keys)
    hist = value_histogram(df, keys, value, {"w": F.lit(True)})
    v = F.col(value).cast("double")
    counts = hist.groupBy(*keys).agg(
        F.sum("w").alias("n"),
        F.sum(F.when(F.col(value).isNotNull(), F.col("w")).otherwise(0)).alias("n_values"),
        F.sum(v * F.col("w")).alias("_sum"),
    )
    ranked = ranked_histogram(hist, keys, value, ["w"], buckets)
    medians = ranked.groupBy(*keys).agg(median(value, "below_w", "w", "total_w").alias("median"))
    out = join_on_keys(counts, medians, keys, "left")
    return out.select(
        *keys,
        F.col("n").cast("long").alias("n"),
        F.col("n_values").cast("long").alias("n_values"),
        F.when(F.col("n_values") > 0, F.col("_sum") / F.col("n_values")).alias("mean"),
        "median",
    )
