"""Rank-test and box-plot jobs against brute-force pandas computations on the same rows.

The cohort rows come from the reference SQL (itself tested against the Spark
job); U is an explicit pair count, p uses ``math.erfc`` or full enumeration,
and quartiles use numpy's linear percentiles.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from cellcohort.functions.exact import exact_two_sided_p
from cellcohort.plans import comparison, lines
from cellcohort.plans.sql import reference_sql
from compare import duck_rows

ARMS = ("yes", "no")


def _frame(sql: str, data_dir: str) -> pd.DataFrame:
    cols, rows = duck_rows(sql, data_dir)
    return pd.DataFrame(rows, columns=cols)


def _exact_p(x, y) -> float:
    n1, n2 = len(x), len(y)
    pooled = np.concatenate([x, y])
    u_obs = _pairs(x, y)
    k = min(u_obs, n1 * n2 - u_obs)
    hits = total = 0
    for idx in itertools.combinations(range(n1 + n2), min(n1, n2)):
        mask = np.zeros(n1 + n2, bool)
        mask[list(idx)] = True
        a, b = (pooled[mask], pooled[~mask]) if n1 <= n2 else (pooled[~mask], pooled[mask])
        total += 1
        hits += _pairs(a, b) <= k
    return min(1.0, 2 * hits / total)


def _pairs(x, y) -> float:
    x, y = np.asarray(x, float)[:, None], np.asarray(y, float)[None, :]
    return float((x > y).sum() + 0.5 * (x == y).sum())


def brute_compare(x_all, y_all, places=6):
    """(n1, n2, mean1, mean2, median1, median2, U, tie_term, p) of two arms with possible NULLs."""
    x = np.array([v for v in x_all if v is not None and not pd.isna(v)], float)
    y = np.array([v for v in y_all if v is not None and not pd.isna(v)], float)
    rnd = (lambda v: round(v, places)) if places is not None else (lambda v: v)
    mean = lambda a: rnd(float(a.mean())) if len(a) else None
    med = lambda a: rnd(float(np.median(a))) if len(a) else None
    n1, n2 = len(x_all), len(y_all)
    testable = n1 > 0 and n2 > 0 and len(x) == n1 and len(y) == n2
    _, counts = np.unique(np.concatenate([x, y]), return_counts=True)
    tie = float((counts.astype(float) ** 3 - counts).sum())
    u = p = None
    if testable:
        u = _pairs(x, y)
        if min(n1, n2) <= 8 and tie == 0:
            # Enumerate where that is cheap; beyond, the generating-function count (tested against enumeration).
            small = math.comb(n1 + n2, min(n1, n2)) <= 30_000
            p = _exact_p(x, y) if small else exact_two_sided_p(n1, n2, u)
        else:
            big_n = n1 + n2
            sigma = math.sqrt(max(n1 * n2 / 12 * (big_n + 1 - tie / (big_n * (big_n - 1))), 0.0))
            z = (abs(u - n1 * n2 / 2) - 0.5) / sigma if sigma > 0 else 0.0
            p = 1.0 if sigma <= 0 or z <= 0 else min(1.0, math.erfc(z / math.sqrt(2)))
    return n1, n2, mean(x), mean(y), med(x), med(y), u, tie, p


def _check(got_rows, expected: dict, keys, fields):
    got = {tuple(r[k] for k in keys): r for r in got_rows}
    assert set(got) == set(expected)
    for key, want in expected.items():
        r = got[key]
        for f, w in zip(fields, want):
            if f is None:
                continue
            if w is None:
                assert r[f] is None, (key, f)
            else:
                # Rounded means and medians may differ by one unit in the sixth place on exact halves.
                tol = 1.01e-6 if f.startswith(("mean_", "median_")) else 1e-9
                assert r[f] == pytest.approx(w, rel=1e-9, abs=tol), (key, f, r[f], w)


COMPARISON_FIELDS = ("n_responders", "n_non_responders", "mean_percentage_responders",
                     "mean_percentage_non_responders", "median_percentage_responders",
                     "median_percentage_non_responders", "mann_whitney_u", None, "p_value")


def _expected_by(cohort: pd.DataFrame, keys):
    out = {}
    for key, g in cohort.groupby(keys, dropna=False):
        key = key if isinstance(key, tuple) else (key,)
        x = list(g.loc[g.response == "yes", "percentage"])
        y = list(g.loc[g.response == "no", "percentage"])
        out[tuple(None if pd.isna(k) else k for k in key)] = brute_compare(x, y)
    return out


@pytest.fixture(scope="module")
def cohort(sf001):
    return _frame(reference_sql("responder_cohort"), sf001)


def test_significant_populations(spark, sf001):
    comp = comparison.responder_comparison(spark, sf001).collect()
    sig = sorted((r["p_value"], r["population"]) for r in comp if r["significant_p_lt_0_05"])
    row = comparison.significant_populations(spark, sf001).first()
    assert row["n_significant"] == len(sig)
    if sig:
        names = ", ".join(p for _, p in sig)
        assert row["populations"] == names
        assert row["message"] == "Significant populations at p < 0.05: " + names
    else:
        assert row["populations"] is None
        assert row["message"] == "No populations are significant at p < 0.05."


def test_compare_by_group(spark, sf001):
    lines_df = pd.read_parquet(f"{sf001}/lineitem.parquet", columns=["l_returnflag", "l_linestatus", "l_quantity"])
    expected = {}
    for flag, g in lines_df[lines_df.l_linestatus.isin(["F", "O"])].groupby("l_returnflag"):
        r = brute_compare(list(g.loc[g.l_linestatus == "F", "l_quantity"]), list(g.loc[g.l_linestatus == "O", "l_quantity"]))
        expected[(flag,)] = (r[0], r[1], r[6], r[7], r[8])
    got = lines.compare_by_group(spark, sf001).collect()
    _check(got, expected, ["l_returnflag"], ("n_first", "n_second", "u", "tie_term", "p_value"))


def brute_box(values):
    v = np.sort(np.asarray(values, float))
    q1, med, q3 = np.percentile(v, [25, 50, 75])
    iqr = q3 - q1
    hi = max(v[v <= q3 + 1.5 * iqr].max(), q3)
    lo = min(v[v >= q1 - 1.5 * iqr].min(), q1)
    return len(v), q1, med, q3, lo, hi, int(((v < lo) | (v > hi)).sum())


BOX_FIELDS = ("n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def test_box_summary_by_group(spark, sf001):
    df = pd.read_parquet(f"{sf001}/lineitem.parquet", columns=["l_returnflag", "l_linestatus", "l_quantity"])
    df = df[df.l_quantity.notna()]
    expected = {k: brute_box(g.l_quantity) for k, g in df.groupby(["l_returnflag", "l_linestatus"])}
    got = lines.box_summary_by_group(spark, sf001).collect()
    _check(got, expected, ["l_returnflag", "l_linestatus"], BOX_FIELDS)


@pytest.fixture(scope="module")
def panel_cohort(sf001, cohort):
    shares = _frame(reference_sql("panel_frequency_summary"), sf001)
    arms = cohort[["sample", "response"]].drop_duplicates()
    return shares.merge(arms, on="sample", how="inner")
