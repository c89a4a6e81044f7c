"""Logistic regression for many rows and few groups, by Newton steps that Spark sums up.

Each step is one aggregate over all rows: the slope and curvature of every group's
log-likelihood, a few numbers for a group. Only those reach the driver, which solves
for the next coefficients. Features are centred and scaled first, so that the size of
a step says how close the maximum is.

Some data have no single finite maximum: one outcome only, features that depend on one
another, or outcomes that a combination of features separates. The coefficients then
grow without end while the curvature vanishes, and no estimate is given. A penalty on
large coefficients makes the maximum finite, for predictions that must not fail.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcohort.sources.staging import staged

MOST_STEPS = 100
#: Coefficients of scaled features are taken as final once a step changes them by less.
SMALL_STEP = 1e-9
#: Curvature below this share of its largest direction counts as none.
FLAT = 1e-13


@dataclass
class Fit:
    """The state of one group's search for its maximum."""

    n: int
    means: np.ndarray
    deviations: np.ndarray
    at: np.ndarray
    step: np.ndarray
    likelihood: float = -np.inf
    curvature: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    state: str = "open"
    penalty: float = 0.0

    def move(self, likelihood: float, slope: np.ndarray, curvature: np.ndarray) -> None:
        """Take the next step from sums found at ``at``, or half the last step if it led down."""
        held = np.full(len(self.at), self.penalty)
        held[0] = 0.0
        likelihood, slope, curvature = likelihood - (held * self.at**2).sum() / 2, slope - held * self.at, curvature + np.diag(held)
        if not likelihood >= self.likelihood - 1e-9 * abs(self.likelihood):
            self.step = self.step / 2
            self.at = self.at - self.step
            return
        self.likelihood, self.curvature = likelihood, curvature
        strengths = np.linalg.eigvalsh(curvature) if np.isfinite(curvature).all() else np.zeros(1)
        if strengths[0] <= FLAT * max(strengths[-1], self.n * FLAT):
            self.state = "endless"
            return
        self.step = np.linalg.solve(curvature, slope)
        self.at = self.at + self.step
        if np.abs(self.step).max() < SMALL_STEP:
            self.state = "done"


def fit_groups(rows: DataFrame, keys: list[str], columns: list[str], penalty: float = 0.0) -> dict[tuple, Fit]:
    """The search for each group's maximum, ended, over staged rows with the outcome in ``_yes``.

    With a ``penalty`` only groups that lack one of the outcomes are without a maximum.
    """
    shape = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.count_if("_yes").alias("yes"), *[f(c).alias(f"{f.__name__}{c}") for f in (F.avg, F.stddev_pop) for c in columns])
    fits: dict[tuple, Fit] = {}
    for r in shape.collect():
        means, deviations = (np.array([r[f"{name}{c}"] for c in columns], dtype=float) for name in ("avg", "stddev_pop"))
        constant = ~(deviations > 1e-12 * np.abs(means))
        if penalty:
            means, deviations = np.nan_to_num(means), np.where(constant, 1.0, deviations)
        fit = fits[tuple(r[k] for k in keys)] = Fit(r["n"], means, deviations, np.zeros(len(columns) + 1), np.zeros(len(columns) + 1), penalty=penalty)
        if r["yes"] in (0, r["n"]) or (constant.any() and not penalty):
            fit.state = "endless"

    for _ in range(MOST_STEPS):
        unsettled = {k: f for k, f in fits.items() if f.state == "open"}
        if not unsettled:
            break
        for key, sums in newton_sums(rows, keys, columns, unsettled).items():
            unsettled[key].move(*sums)
    return fits


def outcome_rows(df: DataFrame, keys: Sequence[str], outcome: Column, features: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """``df`` staged as keys, outcome and numbered features, with the names of the latter."""
    columns = [f"_x{i}" for i in range(len(features))]
    return staged(df.select(*keys, outcome.alias("_yes"), *[F.col(f).cast("double").alias(c) for f, c in zip(features, columns)])), columns


def logistic_effects(df: DataFrame, keys: Sequence[str], outcome: Column, features: Sequence[str]) -> DataFrame:
    """One row per group of ``keys``: ``n`` rows, and the first feature's ``effect`` and ``standard_error``.

    ``outcome`` is a condition, and the effect is how much its log-odds rise with the
    feature while the other features stay the same. Both are null where the likelihood
    has no single finite maximum. Rows must not hold nulls. Groups must be few, as the
    driver keeps some numbers for each.
    """
    keys = list(keys)
    rows, columns = outcome_rows(df, keys, outcome, features)
    found = []
    for key, fit in fit_groups(rows, keys, columns).items():
        effect = error = None
        if fit.state == "done":
            effect = float(fit.at[1] / fit.deviations[0])
            error = float(np.sqrt(np.linalg.inv(fit.curvature)[1, 1]) / fit.deviations[0])
        found.append((*key, fit.n, effect, error))
    types = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)
    return df.sparkSession.createDataFrame(found, f"{types}, n long, effect double, standard_error double")


def cross_fitted_chances(df: DataFrame, fold: str, folds: int, known: Column, outcome: Column, features: Sequence[str], penalty: float = 10.0) -> DataFrame:
    """``df`` with ``probability``, the chance of ``outcome`` learned from rows other than those of the same fold.

    Folds count from 1. A row that is ``known`` is predicted from the known rows of the
    other folds, any other row from all known rows. A missing feature counts as the
    average of the rows learned from. The chance is null where those lack one of the
    two outcomes. ``penalty`` is the weight of half the squared coefficients of scaled
    features, against one for each row's log-likelihood.
    """
    others = F.array_except(F.sequence(F.lit(0), F.lit(folds)), F.array(F.col(fold).cast("int")))
    rows, columns = outcome_rows(df.where(known).withColumn("_model", F.explode(others)), ["_model"], outcome, features)
    fits = fit_groups(rows, ["_model"], columns, penalty)
    models = [(*key, fit.at.tolist(), fit.means.tolist(), fit.deviations.tolist()) for key, fit in fits.items() if fit.state == "done"]
    models = df.sparkSession.createDataFrame(models, "_model int, _at array<double>, _means array<double>, _deviations array<double>")
    asked = df.withColumn("_model", F.when(known, F.col(fold).cast("int")).otherwise(0)).join(F.broadcast(models), "_model", "left")
    odds = sum((F.col("_at")[i] * z for i, z in enumerate(scaled_features(features))), F.lit(0.0))
    return asked.withColumn("probability", 1 / (1 + F.exp(-odds))).drop("_model", "_at", "_means", "_deviations")


def scaled_features(columns: Sequence[str]) -> list[Column]:
    """One for the constant, then each feature centred and scaled by ``_means`` and ``_deviations``; 0 if missing."""
    return [F.lit(1.0), *[F.coalesce((F.col(c) - F.col("_means")[i]) / F.col("_deviations")[i], F.lit(0.0)) for i, c in enumerate(columns)]]


def newton_sums(rows: DataFrame, keys: list[str], columns: list[str], fits: dict[tuple, Fit]) -> dict[tuple, tuple[float, np.ndarray, np.ndarray]]:
    """Each group's log-likelihood, slope and curvature at its present coefficients."""
    types = ", ".join(f"`_k{i}` {rows.schema[k].dataType.simpleString()}" for i, k in enumerate(keys))
    given = [(*key, fit.at.tolist(), fit.means.tolist(), fit.deviations.tolist()) for key, fit in fits.items()]
    state = rows.sparkSession.createDataFrame(given, f"{types}, _at array<double>, _means array<double>, _deviations array<double>")
    same = [rows[k].eqNullSafe(state[f"_k{i}"]) for i, k in enumerate(keys)]
    joined = rows.join(F.broadcast(state), same)

    scaled = scaled_features(columns)
    joined = joined.select(*keys, "_yes", "_at", *[z.alias(f"_z{i}") for i, z in enumerate(scaled)])
    z = [F.col(f"_z{i}") for i in range(len(scaled))]
    joined = joined.withColumn("_odds", sum((F.col("_at")[i] * x for i, x in enumerate(z)), F.lit(0.0)))
    # The chance of the outcome that did not happen, exact also when it is tiny.
    joined = joined.withColumn("_missed", 1 / (1 + F.exp(F.when(F.col("_yes"), F.col("_odds")).otherwise(-F.col("_odds")))))
    signed = F.when(F.col("_yes"), F.col("_missed")).otherwise(-F.col("_missed"))
    weight = F.col("_missed") * (1 - F.col("_missed"))
    pairs = [(i, j) for i in range(len(z)) for j in range(i, len(z))]
    sums = joined.groupBy(*keys).agg(
        F.sum(F.log1p(-F.col("_missed"))).alias("likelihood"),
        F.array(*[F.sum(signed * x) for x in z]).alias("slope"),
        F.array(*[F.sum(weight * z[i] * z[j]) for i, j in pairs]).alias("curvature"),
    )
    found = {}
    for r in sums.collect():
        curvature = np.zeros((len(z), len(z)))
        for (i, j), value in zip(pairs, r["curvature"]):
            curvature[i, j] = curvature[j, i] = value
        likelihood = r["likelihood"] if r["likelihood"] is not None else -np.inf
        found[tuple(r[k] for k in keys)] = (likelihood, np.array(r["slope"]), curvature)
    return found
