"""Mann-Whitney U comparison: fixed cases, brute-force pair counts and published p-values."""

from __future__ import annotations

import itertools
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellcohort.functions.exact import exact_two_sided_p, lower_tail_counts
from cellcohort.functions.stats import normal_two_sided_p
from cellcohort.operators.compare import compare_groups
from cellcohort.operators.ranks import ranked_histogram, value_histogram


def _frame(spark, groups: dict[str, tuple[list, list]]):
    rows = []
    for g, (x, y) in groups.items():
        rows += [(g, "yes", None if v is None else float(v)) for v in x]
        rows += [(g, "no", None if v is None else float(v)) for v in y]
    return spark.createDataFrame(rows, "g string, arm string, v double")


def _compare(spark, groups, **kw):
    out = compare_groups(_frame(spark, groups), ["g"], "arm", "v", places=None, **kw)
    return {r["g"]: r for r in out.collect()}


def brute_u(x, y) -> float:
    return sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in x for b in y)


def brute_exact_p(x, y) -> float:
    """Two-sided exact p by enumerating every split of the pooled values."""
    pooled = list(x) + list(y)
    n1, n2 = len(x), len(y)
    u_obs = brute_u(x, y)
    k = min(u_obs, n1 * n2 - u_obs)
    hits = total = 0
    for idx in itertools.combinations(range(len(pooled)), n1):
        a = [pooled[i] for i in idx]
        b = [pooled[i] for i in range(len(pooled)) if i not in idx]
        total += 1
        hits += brute_u(a, b) <= k
    return min(1.0, 2 * hits / total)


CASES = [
    ([1, 2, 3], [4, 5, 6], 0.0, 0.1),
    ([3, 6, 7, 9], [1, 2, 4, 5, 8], 15.0, 0.2857142857142857),
    ([1, 4], [2, 3], 2.0, 1.0),
    (list(range(1, 9)), list(range(9, 18)), 0.0, 8.227067050596462e-05),
    (list(range(1, 10)), list(range(10, 19)), 0.0, 0.0004122948020616911),
    ([1, 2, 2, 3], [2, 3, 4, 5], 2.5, 0.13665824773814753),
]


def test_fixed_cases(spark):
    groups = {f"c{i}": (x, y) for i, (x, y, _, _) in enumerate(CASES)}
    got = _compare(spark, groups)
    for i, (_, _, u, p) in enumerate(CASES):
        r = got[f"c{i}"]
        assert r["u"] == u
        assert r["p_value"] == pytest.approx(p, rel=1e-9, abs=1e-15)


def test_null_value_or_empty_arm_gives_no_statistic(spark):
    got = _compare(spark, {"null": ([1, None], [2, 3]), "empty": ([1, 2], [])})
    assert got["null"]["n1"] == 2 and got["null"]["u"] is None and got["null"]["p_value"] is None
    assert got["null"]["significant"] is False
    assert got["empty"]["n2"] == 0 and got["empty"]["u"] is None and got["empty"]["p_value"] is None


def test_all_values_tied_gives_p_one(spark):
    got = _compare(spark, {"tied": ([5, 5, 5], [5, 5])})
    assert got["tied"]["u"] == 3.0
    assert got["tied"]["p_value"] == 1.0


def test_exact_counts_match_enumeration():
    for m, n in [(1, 1), (2, 3), (3, 3), (4, 5), (3, 7)]:
        counts = lower_tail_counts(m, n, m * n)
        assert sum(counts) == math.comb(m + n, m)
        brute = [0] * (m * n + 1)
        for idx in itertools.combinations(range(m + n), m):
            brute[sum(i - j for j, i in enumerate(idx))] += 1
        assert counts == brute


@pytest.mark.parametrize(
    "x,y",
    [([1.5, 7.0, 3.0], [2.0, 4.0, 9.0, 10.0]), ([0.1], [0.2, 0.3]), ([4.0, 8.0, 1.0, 2.0], [3.0, 5.0, 6.0, 7.0, 9.0])],
)
def test_exact_p_matches_enumeration(x, y):
    assert exact_two_sided_p(len(x), len(y), brute_u(x, y)) == pytest.approx(brute_exact_p(x, y), rel=1e-12)


def test_published_p_values_from_u(spark):
    # (U, tie term, p) of five published comparisons with arms of 993 and 975 samples.
    published = [
        (515276.0, 0.0, 0.013344218813937624),
        (459971.0, 0.0, 0.055702309738266245),
        (464546.0, 6.0, 0.12105079805790867),
        (466510.0, 0.0, 0.16315013268752876),
        (478176.0, 0.0, 0.6390858847346418),
    ]
    df = spark.createDataFrame([(993, 975, u, t) for u, t, _ in published], "n1 long, n2 long, u double, t double")
    got = df.select(normal_two_sided_p(F.col("n1"), F.col("n2"), F.col("u"), F.col("t")).alias("p")).collect()
    for r, (_, _, p) in zip(got, published):
        assert r["p"] == pytest.approx(p, abs=1e-12)


values = st.lists(st.integers(min_value=0, max_value=12), min_size=1, max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(x=values, y=values, buckets=st.integers(min_value=1, max_value=7))
def test_u_equals_pair_count_and_swapping_arms_mirrors_it(spark, x, y, buckets):
    got = _compare(spark, {"a": (x, y), "b": (y, x)}, buckets=buckets)
    assert got["a"]["u"] == brute_u(x, y)
    assert got["b"]["u"] == len(x) * len(y) - got["a"]["u"]
    assert got["a"]["p_value"] == pytest.approx(got["b"]["p_value"], rel=1e-12)
    assert got["a"]["median1"] == pytest.approx(sorted(x)[(len(x) - 1) // 2] / 2 + sorted(x)[len(x) // 2] / 2)


def test_ranks_move_the_histogram_once(spark, capsys):
    rows = _frame(spark, {"g1": (range(50), range(25, 75)), "g2": ([1, 1, 2], [2])})
    hist = value_histogram(rows, ["g"], "v", {"w": F.lit(True)})
    ranked = ranked_histogram(hist, ["g"], "v", ["w"], buckets=8)
    below = {(r["g"], r["v"]): (r["below_w"], r["total_w"]) for r in ranked.collect()}
    assert below["g1", 0.0] == (0, 100) and below["g1", 74.0] == (99, 100) and below["g2", 2.0] == (2, 4)
    ranked.explain()
    assert capsys.readouterr().out.split("Initial Plan")[0].count("Exchange hashpartitioning") == 1
