"""Exact box-plot statistics per group, without collecting any group.

Quartiles are linearly interpolated at zero-based position ``(n - 1) * q`` of
the sorted values. The upper whisker is the largest value at or below
``q3 + 1.5 IQR`` but never below ``q3``; the lower whisker mirrors it.
Outliers lie strictly outside the whiskers, which is the same as strictly
outside the fences, so one pass over the ranked histogram gives all numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcohort.operators.ranks import DEFAULT_BUCKETS, join_on_keys, median, quantile, ranked_histogram, value_histogram


def _fences(quartiles: DataFrame, whisker: float) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return quartiles.withColumns(
        {"_fence_low": F.col("q1") - whisker * iqr, "_fence_high": F.col("q3") + whisker * iqr}
    )


def box_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    whisker: float = 1.5,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """One row per group with at least one non-NULL value.

    Columns: keys, ``n``, ``q1``, ``median``, ``q3``, ``whisker_low``,
    ``whisker_high``, ``n_outliers``.
    """
    keys = list(keys)
    vals = df.where(F.col(value).isNotNull())
    hist = value_histogram(vals, keys, value, {"w": F.lit(True)})
    ranked = ranked_histogram(hist, keys, value, ["w"], buckets)
    quartiles = ranked.groupBy(*keys).agg(
        F.first("total_w").cast("long").alias("n"),
        quantile(value, "below_w", "w", "total_w", 0.25).alias("q1"),
        median(value, "below_w", "w", "total_w").alias("median"),
        quantile(value, "below_w", "w", "total_w", 0.75).alias("q3"),
    )
    fenced = join_on_keys(ranked, _fences(quartiles, whisker).select(*keys, "_fence_low", "_fence_high"), keys)
    v = F.col(value).cast("double")
    ends = fenced.groupBy(*keys).agg(
        F.min(F.when(v >= F.col("_fence_low"), v)).alias("_low"),
        F.max(F.when(v <= F.col("_fence_high"), v)).alias("_high"),
        F.sum(F.when((v < F.col("_fence_low")) | (v > F.col("_fence_high")), F.col("w")).otherwise(0))
        .cast("long")
        .alias("n_outliers"),
    )
    out = join_on_keys(quartiles, ends, keys)
    return out.select(
        *keys,
        "n",
        "q1",
        "median",
        "q3",
        F.least(F.col("q1"), F.col("_low")).alias("whisker_low"),
        F.greatest(F.col("q3"), F.col("_high")).alias("whisker_high"),
        "n_outliers",
    )


def box_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    whisker: float = 1.5,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """The rows whose value lies strictly beyond their group's whiskers, with ``side`` low or high."""
    keys = list(keys)
    stats = box_statistics(df, keys, value, whisker, buckets)
    fences = _fences(stats, whisker).select(*keys, "_fence_low", "_fence_high")
    vals = df.where(F.col(value).isNotNull())
    v = F.col(value).cast("double")
    joined = join_on_keys(vals, fences, keys)
    side = F.when(v < F.col("_fence_low"), "low").when(v > F.col("_fence_high"), "high")
    return joined.withColumn("side", side).where(F.col("side").isNotNull()).drop("_fence_low", "_fence_high")
