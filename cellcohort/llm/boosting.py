"""Gradient-boosted trees over small integer features, fitted on counted feature combinations.

Spark counts how often each combination of features goes with a positive label; the
trees are fitted on those counts and scored as column expressions.
"""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tree:
    """Two levels of questions ``feature <= cut`` and the four values they lead to."""

    root: tuple[str, int]
    inner: tuple[tuple[str, int], tuple[str, int]]
    values: tuple[float, float, float, float]

    def value(self, row: dict[str, int]) -> float:
        side = 0 if row[self.root[0]] <= self.root[1] else 1
        feature, cut = self.inner[side]
        return self.values[2 * side + (row[feature] > cut)]

    def column(self, feature: Callable[[str], Column]) -> Column:
        sides = [
            F.when(feature(name) <= cut, self.values[2 * k]).otherwise(self.values[2 * k + 1]) for k, (name, cut) in enumerate(self.inner)
        ]
        return F.when(feature(self.root[0]) <= self.root[1], sides[0]).otherwise(sides[1])


def best_split(rows: list[tuple[dict[str, int], float, float]], features: Sequence[str]) -> tuple[str, int]:
    """The question that separates gradients best; rows are (features, gradient, curvature)."""
    best, choice = -1.0, (features[0], 0)
    for name in features:
        sums: dict[int, list[float]] = {}
        for row, g, h in rows:
            held = sums.setdefault(row[name], [0.0, 0.0])
            held[0] += g
            held[1] += h
        all_g, all_h = (sum(x[i] for x in sums.values()) for i in (0, 1))
        g = h = 0.0
        for cut in sorted(sums)[:-1]:
            g, h = g + sums[cut][0], h + sums[cut][1]
            gain = g * g / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1)
            if gain > best:
                best, choice = gain, (name, cut)
    return choice


def boost(counts: Sequence[tuple[dict[str, int], float, float]], features: Sequence[str], trees: int = 12, rate: float = 0.5) -> list[Tree]:
    """Trees for counted rows of (features, positives, negatives), by logistic loss."""
    scores, grown = [0.0] * len(counts), []
    for _ in range(trees if counts else 0):
        rows = []
        for (row, yes, no), score in zip(counts, scores):
            p = 1 / (1 + math.exp(-score))
            rows.append((row, yes * (1 - p) - no * p, (yes + no) * p * (1 - p)))
        root = best_split(rows, features)
        sides = [[x for x in rows if (x[0][root[0]] > root[1]) == bool(k)] for k in (0, 1)]
        inner = tuple(best_split(side, features) for side in sides)
        values = []
        for side, (name, cut) in zip(sides, inner):
            for over in (False, True):
                own = [x for x in side if (x[0][name] > cut) == over]
                values.append(rate * sum(x[1] for x in own) / (sum(x[2] for x in own) + 1))
        grown.append(Tree(root, inner, tuple(values)))
        scores = [s + grown[-1].value(row) for s, (row, _, _) in zip(scores, counts)]
    return grown


def total(trees: Sequence[Tree], row: dict[str, int]) -> float:
    """The summed score, added in the order of :func:`total_column`, so that both are equal to the last bit."""
    return functools.reduce(operator.add, (t.value(row) for t in trees), 0.0)


def total_column(trees: Sequence[Tree], feature: Callable[[str], Column]) -> Column:
    """The summed score as an expression over columns or struct fields named by ``feature``."""
    return sum((t.column(feature) for t in trees), F.lit(0.0))
