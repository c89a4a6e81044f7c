"""Analyses of response against direct calculations on the same cohort rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cellcohort.operators import shift
from cellcohort.operators.logistic import cross_fitted_chances, logistic_effects
from cellcohort.operators.shift import arm_shift, exact_dot
from cellcohort.plans import comparison, response, summary
from cellcohort.plans.summary import current_sheet


def close(a, b, tolerance=1e-9):
    if a is None or b is None or pd.isna(a) or pd.isna(b):
        return (a is None or pd.isna(a)) and (b is None or pd.isna(b))
    return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)


@pytest.fixture(scope="module", params=["sf0001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def cohort(spark, folder):
    return summary.responder_cohort_rows(spark, folder).toPandas()


def normal_p(z: float) -> float:
    return 1.0 if z <= 0 else math.erfc(z / math.sqrt(2))


def direct_fit(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood coefficients and standard errors of an intercept and the columns of ``x``."""
    x = np.column_stack([np.ones(len(x)), x])
    b = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ b))
        curvature = (x * (p * (1 - p))[:, None]).T @ x
        b = b + np.linalg.solve(curvature, x.T @ (y - p))
    return b, np.sqrt(np.diag(np.linalg.inv(curvature)))


def test_adjusted_odds_equal_a_direct_fit(spark, folder, cohort):
    ages = current_sheet(spark, folder).select("sample", "age").toPandas()
    rows = cohort.merge(ages, on="sample")
    rows = rows[(rows.time_from_treatment_start == 0) & rows.percentage.notna() & rows.age.notna() & rows.sex.isin(["M", "F"])]
    found = {r["population"]: r for r in response.adjusted_response_odds(spark, folder).collect()}
    assert set(found) == set(rows.population)
    for population, own in rows.groupby("population"):
        b, se = direct_fit(np.column_stack([own.percentage, own.age, own.sex == "M"]).astype(float), (own.response == "yes").to_numpy(float))
        expected = [math.exp(b[1]), math.exp(b[1] - 1.959964 * se[1]), math.exp(b[1] + 1.959964 * se[1]), normal_p(abs(b[1]) / se[1])]
        r = found[population]
        assert r["n_samples"] == len(own)
        assert all(close(r[c], e, 1e-7) for c, e in zip(("odds_ratio", "ci_low", "ci_high", "p_value"), expected))


def test_no_effect_without_a_finite_maximum(spark):
    rng = np.random.default_rng(2)
    x, z = rng.normal(size=60), rng.normal(size=60)
    noisy = (x + rng.normal(size=60) > 0).tolist()
    near = (x > 0).tolist()
    near[int(np.argmax(x))] = False
    groups = {
        "fine": (x, z, noisy),
        "nearly separated": (x, z, near),
        "separated": (x, z, (x > 0).tolist()),
        "touching": (np.round(x), z, [v > 0 or (v == 0 and i % 2 == 0) for i, v in enumerate(np.round(x))]),
        "separated by the other": (x, z, (z > 0.3).tolist()),
        "one outcome": (x, z, [True] * 60),
        "constant": (x, np.ones(60), noisy),
        "dependent": (x, 3 * x + 1, noisy),
        "single": (x[:1], z[:1], [True]),
    }
    rows = [(name, float(a), float(b), bool(y)) for name, (xs, zs, ys) in groups.items() for a, b, y in zip(xs, zs, ys)]
    df = spark.createDataFrame(rows, "name string, x double, z double, yes boolean")
    found = {r["name"]: r for r in logistic_effects(df, ["name"], F.col("yes"), ["x", "z"]).collect()}
    assert {name: r["effect"] is not None for name, r in found.items()} == {name: name in ("fine", "nearly separated") for name in groups}
    for name in ("fine", "nearly separated"):
        xs, zs, ys = groups[name]
        b, se = direct_fit(np.column_stack([xs, zs]), np.array(ys, dtype=float))
        assert close(found[name]["effect"], b[1], 1e-7) and close(found[name]["standard_error"], se[1], 1e-6)


def test_changes_from_baseline(spark, folder, cohort):
    rows = cohort[cohort.percentage.notna() & cohort.time_from_treatment_start.notna()]
    values = rows.groupby(["subject", "response", "population", "time_from_treatment_start"]).percentage.mean()
    changes: dict[tuple, dict[str, list]] = {}
    for (subject, arm, population, time), value in values.items():
        start = values.get((subject, arm, population, 0))
        if time != 0 and start is not None:
            changes.setdefault((int(time), population), {"yes": [], "no": []})[arm].append(round(value - start, 9))
    found = {(r["time_from_treatment_start"], r["population"]): r for r in response.change_from_baseline(spark, folder).collect()}
    assert set(found) == set(changes) and any(time < 0 for time, _ in found)
    for key, arms in changes.items():
        r, (yes, no) = found[key], (np.array(arms["yes"]), np.array(arms["no"]))
        assert (r["n_responders"], r["n_non_responders"]) == (len(yes), len(no))
        for name, own in (("responders", yes), ("non_responders", no)):
            assert close(r[f"mean_change_{name}"], own.mean() if len(own) else None) and close(r[f"median_change_{name}"], np.median(own) if len(own) else None)
        apart = yes[:, None] - no[None, :]
        assert close(r["mann_whitney_u"], (apart > 0).sum() + (apart == 0).sum() / 2 if apart.size else None)


def test_clustered_comparison(spark, folder, cohort):
    found = {r["population"]: r for r in response.clustered_comparison(spark, folder).collect()}
    for population, own in cohort[cohort.percentage.notna()].groupby("population"):
        ranks = own.percentage.rank()
        scores = (ranks - (len(own) + 1) / 2).groupby([own.subject, own.response]).sum()
        arms, sizes = scores.groupby(level="response").size(), own.response.value_counts()
        k1, k2, n1, n2 = arms["yes"], arms["no"], sizes["yes"], sizes["no"]
        u = ranks[own.response == "yes"].sum() - n1 * (n1 + 1) / 2
        sigma = math.sqrt(k1 * k2 / ((k1 + k2) * (k1 + k2 - 1)) * (scores**2).sum())
        r = found[population]
        assert tuple(r)[1:5] == (k1, k2, n1, n2) and r["mann_whitney_u"] == u
        assert close(r["p_value"], normal_p((abs(u - n1 * n2 / 2) - 0.5) / sigma), 1e-8)


def test_subgroups_and_false_discoveries(spark, folder):
    found = response.subgroup_screen(spark, folder).toPandas()
    whole = {tuple(r)[:4]: r for r in comparison.comparison_all_cohorts(spark, folder).where("mann_whitney_u is not null").collect()}
    spanning = found[found.sex.isna() & found.time_from_treatment_start.isna()]
    for r in spanning.itertuples():
        if (r.condition_key, r.treatment_key, r.sample_type_key, r.population) in whole:
            assert close(r.p_value, whole[r.condition_key, r.treatment_key, r.sample_type_key, r.population]["p_value"])
    assert (found.n_responders > 0).all() and (found.n_non_responders > 0).all() and len(found) > len(spanning)
    p = found.p_value.to_numpy()
    rates = np.array([x * len(p) / (p <= x).sum() for x in p])
    assert np.allclose(found.q_value, [rates[p >= x].min() for x in p], rtol=1e-12)
    assert (found.discovery == (found.q_value < 0.05)).all()


def test_q_values_with_ties_and_missing(spark):
    tests = spark.createDataFrame([(i, p) for i, p in enumerate([0.01, 0.01, 0.04, 0.03, 1.0, None])], "id int, p double")
    found = {r["id"]: r["q_value"] for r in response.with_q_values(tests, "p").collect()}
    assert found[5] is None and all(close(found[i], q) for i, q in enumerate([0.025, 0.025, 0.05, 0.05, 1.0]))


def test_effect_across_projects(spark, folder, cohort):
    found = {r["population"]: r for r in response.effect_across_projects(spark, folder).collect()}
    for population, own in cohort[cohort.percentage.notna()].groupby("population"):
        d, v = [], []
        for _, project in own.groupby("project"):
            yes, no = (project.percentage[project.response == arm].to_numpy() for arm in ("yes", "no"))
            if min(len(yes), len(no)) >= 2 and (spread := yes.var(ddof=1) / len(yes) + no.var(ddof=1) / len(no)) > 0:
                d.append(yes.mean() - no.mean())
                v.append(spread)
        d, w, k = np.array(d), 1 / np.array(v), len(d)
        if not k:
            assert population not in found
            continue
        q = (w * (d - (w * d).sum() / w.sum()) ** 2).sum()
        tau = max(0, (q - (k - 1)) / (w.sum() - (w**2).sum() / w.sum())) if k > 1 else 0
        u = 1 / (1 / w + tau)
        difference, se = (u * d).sum() / u.sum(), 1 / math.sqrt(u.sum())
        expected = [k, difference, difference - 1.959964 * se, difference + 1.959964 * se, normal_p(abs(difference) / se), tau, max(0, 100 * (q - k + 1) / q) if k > 1 else 0]
        assert all(close(a, b, 1e-7) for a, b in zip(tuple(found[population])[1:], expected))


def direct_shift(x: np.ndarray, y: np.ndarray, places: int = 6) -> tuple:
    """The median and interval of all differences, formed one by one in whole units."""
    x, y = (np.round(np.asarray(v, dtype=float) * 10**places).astype(int) for v in (x, y))
    apart = np.sort((x[:, None] - y[None, :]).ravel())
    n = len(apart)
    if not n:
        return None, None, None
    c = math.floor(n / 2 - 1.959964 * math.sqrt(n * (len(x) + len(y) + 1) / 12))
    ends = (apart[c - 1] / 10**places, apart[n - c] / 10**places) if c >= 1 else (None, None)
    return (apart[(n - 1) // 2] + apart[n // 2]) / (2 * 10**places), *ends


def test_shift_equals_all_differences(spark, folder, cohort):
    found = {r["population"]: r for r in response.response_shift(spark, folder).collect()}
    values = cohort[cohort["percentage"].notna()]
    assert set(found) == set(values["population"])
    for population, own in values.groupby("population"):
        x, y = (own.loc[own["response"] == arm, "percentage"].to_numpy() for arm in ("yes", "no"))
        r = found[population]
        assert (r["n_responders"], r["n_non_responders"]) == (len(x), len(y))
        assert (r["shift"], r["ci_low"], r["ci_high"]) == direct_shift(x, y)


def test_neighbouring_ranks_of_a_shift_share_their_rows(spark, monkeypatch):
    x, y = np.arange(60) / 1e3 + 50, np.arange(60) / 1e3 + 50.0005
    df = spark.createDataFrame([(1, arm, float(v)) for arm, values in (("a", x), ("b", y)) for v in values], "g int, arm string, v double")
    written, staged = [], shift.staged
    monkeypatch.setattr(shift, "staged", lambda rows: written.append(staged(rows)) or written[-1])
    found = arm_shift(df, ["g"], "arm", "v", ("a", "b")).first()
    assert tuple(found)[3:] == direct_shift(x, y)
    assert written[-1].count() == len(x) + 3 * len(y)


def test_shift_with_ties_single_values_and_an_empty_arm(spark):
    rng = np.random.default_rng(3)
    arms = {
        "ties": (rng.integers(0, 4, 40) / 2, np.full(60, 1.5)),
        "wide": (rng.normal(50, 30, 70).round(6), rng.normal(-20, 40, 55).round(6)),
        "one": ([3.25], [1.0]),
        "empty": ([1.0, 2.0], []),
        None: ([5.0], [5.0, 7.0]),
    }
    rows = [(g, arm, float(v)) for g, both in arms.items() for arm, own in zip(("a", "b"), both) for v in own]
    rows += [("ties", "a", None), ("ties", "c", 9.0), ("ties", None, 9.0)]
    df = spark.createDataFrame(rows, "g string, arm string, v double")
    found = {r["g"]: r for r in arm_shift(df, ["g"], "arm", "v", ("a", "b")).collect()}
    assert set(found) == set(arms)
    for g, (x, y) in arms.items():
        assert (found[g]["n1"], found[g]["n2"]) == (len(x), len(y))
        assert tuple(found[g])[3:] == direct_shift(x, y)
    assert arm_shift(df.where("false"), ["g"], "arm", "v", ("a", "b")).count() == 0


def test_pair_counts_beyond_64_bits_are_exact():
    a, b = np.array([3 * 10**12 + 1, 7]), np.array([5 * 10**12 + 3, 2])
    assert exact_dot(a, b) == (3 * 10**12 + 1) * (5 * 10**12 + 3) + 14


def log_loss(p: np.ndarray, y: np.ndarray) -> float:
    return float(-np.log(np.where(y == 1, p, 1 - p)).mean())


def test_predictions_are_as_good_as_a_direct_fit_with_the_same_folds(spark, sf001):
    found = response.predict_response(spark, sf001).toPandas()
    sheet = current_sheet(spark, sf001).select("sample", "b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte").toPandas()
    known = found[found["response"].isin(["yes", "no"])].merge(sheet, on="sample")
    assert known["fold"].isin(range(1, 6)).all() and (known.groupby("subject")["fold"].nunique() == 1).all()
    assert found.loc[~found["sample"].isin(known["sample"]), "fold"].isna().all()
    counts = known[["b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte"]].to_numpy(dtype=float)
    x, y = 100 * counts[:, :4] / counts.sum(axis=1, keepdims=True), (known["response"] == "yes").to_numpy(dtype=float)
    direct = np.zeros(len(y))
    for fold in range(1, 6):
        own = (known["fold"] == fold).to_numpy()
        middle = x[~own].mean(axis=0)
        b, _ = direct_fit(x[~own] - middle, y[~own])
        direct[own] = 1 / (1 + np.exp(-b[0] - (x[own] - middle) @ b[1:]))
    assert log_loss(known["probability"].to_numpy(), y) <= log_loss(direct, y) + 0.005


def test_a_known_outcome_never_reaches_its_own_prediction(spark):
    rng = np.random.default_rng(8)
    rows = [(i, 1 + i % 5, i % 7 != 0, bool(rng.random() < 0.5), float(rng.normal()), None if i % 9 == 0 else 1.0) for i in range(120)]
    schema = "id long, fold int, known boolean, yes boolean, x double, same double"

    def chances(rows):
        df = spark.createDataFrame(rows, schema)
        found = cross_fitted_chances(df, "fold", 5, F.col("known"), F.col("yes"), ["x", "same"]).collect()
        return {r["id"]: r["probability"] for r in found}

    before = chances(rows)
    after = chances([(i, f, k, not y if f == 2 else y, *rest) for i, f, k, y, *rest in rows])
    own = [r[0] for r in rows if r[1] == 2 and r[2]]
    assert all(close(before[i], after[i]) for i in own) and any(not close(before[i], after[i]) for i in before if i not in own)
    separated = chances([(i, f, k, x > 0, x, s) for i, f, k, _, x, s in rows])
    assert all(p is not None and 0 < p < 1 for p in separated.values())
    assert set(chances([(i, f, k, True, *rest) for i, f, k, _, *rest in rows]).values()) == {None}
