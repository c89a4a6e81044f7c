"""Two-arm Mann-Whitney U comparison per group, as native Spark aggregations.

For every group the rows of two arms are reduced to a value histogram, ranked
with the bucketed prefix sums of :mod:`cellcohort.operators.ranks`, and folded
into arm sizes, means, exact medians, the first arm's U, the tie term and a
two-sided p-value. Only the final per-group rows reach the exact-p UDF.

Semantics:

* ``n1``/``n2`` count the arm's rows, NULL values included.
* Means and medians skip NULLs (median: midpoint for an even count).
* ``U`` counts pairs (first x, second y) with x > y plus half the ties. U and
  p are NULL when an arm is empty or holds a NULL value.
* p is exact when the smaller arm has at most 8 values and nothing ties, else
  the normal approximation with tie and continuity corrections.
* ``significant`` is ``p < alpha``, false when p is NULL. Rows are the unit of
  the test: repeated measures and multiple tests are not adjusted for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcohort.functions.exact import exact_p_or_null
from cellcohort.functions.stats import normal_two_sided_p
from cellcohort.operators.ranks import DEFAULT_BUCKETS, join_on_keys, median, ranked_histogram, value_histogram
from cellcohort.study import DEFAULT_ALPHA, RESPONDER_ARMS


def compare_groups(
    df: DataFrame,
    keys: Sequence[str],
    arm: str,
    value: str,
    arms: tuple[str, str] = RESPONDER_ARMS,
    alpha: float = DEFAULT_ALPHA,
    places: int | None = 6,
    method: str = "auto",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """One row per group with rows in either arm.

    Columns: keys, ``n1``, ``n2``, ``mean1``, ``mean2``, ``median1``,
    ``median2``, ``u``, ``tie_term``, ``p_value``, ``significant``. ``places``
    rounds the means and medians (``None``: unrounded). ``method`` is
    ``auto``, ``exact`` (exact p wherever there are no ties) or
    ``asymptotic`` (never exact).
    """
    first, second = arms
    keys = list(keys)
    rows = df.where(F.col(arm).isin(first, second))
    hist = value_histogram(rows, keys, value, {"a": F.col(arm) == first, "b": F.col(arm) == second})

    v = F.col(value).cast("double")
    isnull = F.col(value).isNull()
    stats = hist.groupBy(*keys).agg(
        F.sum("a").alias("n1"),
        F.sum("b").alias("n2"),
        F.sum(F.when(isnull, F.col("a") + F.col("b")).otherwise(0)).alias("_n_null"),
        F.sum(F.when(~isnull, F.col("a"))).alias("_n1v"),
        F.sum(F.when(~isnull, F.col("b"))).alias("_n2v"),
        F.sum(v * F.col("a")).alias("_s1"),
        F.sum(v * F.col("b")).alias("_s2"),
    )

    ranked = ranked_histogram(hist, keys, value, ["a", "b"], buckets)
    t = (F.col("a") + F.col("b")).cast("double")
    two_u = (F.col("a").cast("decimal(20,0)") * (F.col("below_b") * 2 + F.col("b")).cast("decimal(20,0)"))
    rank_stats = ranked.groupBy(*keys).agg(
        F.sum(two_u).alias("_two_u"),
        F.sum(t * t * t - t).alias("tie_term"),
        median(value, "below_a", "a", "total_a").alias("_med1"),
        median(value, "below_b", "b", "total_b").alias("_med2"),
    )
    out = join_on_keys(stats, rank_stats, keys, "left")

    def rnd(c: Column) -> Column:
        return F.round(c, places) if places is not None else c

    n1v, n2v = F.coalesce(F.col("_n1v"), F.lit(0)), F.coalesce(F.col("_n2v"), F.lit(0))
    testable = (F.col("n1") > 0) & (F.col("n2") > 0) & (F.col("_n_null") == 0)
    u = F.when(testable, (F.col("_two_u") / 2).cast("double"))
    tie = F.coalesce(F.col("tie_term"), F.lit(0.0))
    normal = normal_two_sided_p(F.col("n1"), F.col("n2"), F.col("u"), F.col("tie_term"))
    if method == "asymptotic":
        p = normal
    else:
        exact = exact_p_or_null(F.col("n1"), F.col("n2"), F.col("u"), F.col("tie_term"), any_size=method == "exact")
        p = F.when(F.col("u").isNull(), F.lit(None).cast("double")).otherwise(F.coalesce(exact, normal))
    result = out.select(
        *keys,
        F.col("n1").cast("long").alias("n1"),
        F.col("n2").cast("long").alias("n2"),
        rnd(F.when(n1v > 0, F.col("_s1") / n1v)).alias("mean1"),
        rnd(F.when(n2v > 0, F.col("_s2") / n2v)).alias("mean2"),
        rnd(F.col("_med1")).alias("median1"),
        rnd(F.col("_med2")).alias("median2"),
        u.alias("u"),
        tie.alias("tie_term"),
    )
    result = result.withColumn("p_value", p)
    return result.withColumn("significant", F.coalesce(F.col("p_value") < alpha, F.lit(False)))


# Column names of the responder comparison report.
RESPONDER_COLUMNS: dict[str, str] = {
    "n1": "n_responders",
    "n2": "n_non_responders",
    "mean1": "mean_percentage_responders",
    "mean2": "mean_percentage_non_responders",
    "median1": "median_percentage_responders",
    "median2": "median_percentage_non_responders",
    "u": "mann_whitney_u",
    "p_value": "p_value",
    "significant": "significant_p_lt_0_05",
}


def responder_table(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rename :func:`compare_groups` output to the responder comparison report columns."""
    return stats.select(*keys, *[F.col(src).alias(dst) for src, dst in RESPONDER_COLUMNS.items()])
