"""Exact two-sided Mann-Whitney p-values for small, untied arms.

Under the null hypothesis all ``C(m + n, m)`` arrangements of the two arms are
equally likely. The number of arrangements with statistic ``u`` is the
coefficient of ``q^u`` in the Gaussian binomial

    prod_{i=1..m} (1 - q^(n + i)) / (1 - q^i),

so the lower tail up to ``k`` needs only the first ``k + 1`` coefficients.
Each factor is one shifted subtraction and one strided running sum over exact
Python integers, O(m * k) in total. The pandas UDF runs on the already
aggregated per-group statistics (one row per group), never on sample rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Arms up to this size (the smaller one) with no tied values get the exact p.
EXACT_MAX_SMALLER_ARM = 8


def lower_tail_counts(m: int, n: int, k: int) -> list[int]:
    """Number of arrangements with U = 0..k for arms of sizes m and n."""
    coef = np.zeros(k + 1, dtype=object)
    coef[:] = 0
    coef[0] = 1
    for i in range(1, m + 1):
        shift = n + i
        if shift <= k:
            coef[shift:] = coef[shift:] - coef[: k + 1 - shift]
        for r in range(min(i, k + 1)):
            coef[r::i] = np.cumsum(coef[r::i])
    return [int(c) for c in coef]


def exact_two_sided_p(n1: int, n2: int, u: float) -> float:
    """``min(1, 2 * P(U' <= min(U, n1 n2 - U)))`` under all arrangements."""
    m, n = min(n1, n2), max(n1, n2)
    k = int(math.floor(min(u, n1 * n2 - u)))
    if k < 0:
        return 0.0
    tail = sum(lower_tail_counts(m, n, k))
    return min(1.0, 2 * tail / math.comb(m + n, m))


def _exact_or_null(n1: pd.Series, n2: pd.Series, u: pd.Series, tie_term: pd.Series, limit: pd.Series) -> pd.Series:
    out = []
    for a, b, stat, ties, cap in zip(n1, n2, u, tie_term, limit):
        eligible = (
            pd.notna(stat)
            and pd.notna(a)
            and pd.notna(b)
            and a > 0
            and b > 0
            and min(a, b) <= cap
            and pd.notna(ties)
            and ties == 0
        )
        out.append(exact_two_sided_p(int(a), int(b), float(stat)) if eligible else None)
    return pd.Series(out, dtype="float64")


_exact_udf = F.pandas_udf(_exact_or_null, DoubleType())


def exact_p_or_null(n1: Column, n2: Column, u: Column, tie_term: Column, any_size: bool = False) -> Column:
    """Exact p where the smaller arm has at most 8 values and nothing ties, else NULL.

    ``any_size`` lifts the size limit (the cost grows with ``m * min(U, mn - U)``).
    Eligibility is tested inside the UDF, because Spark evaluates a Python UDF
    for every row of its input regardless of an enclosing ``when``.
    """
    cap = F.lit(2**62 if any_size else EXACT_MAX_SMALLER_ARM).cast("long")
    return _exact_udf(n1.cast("long"), n2.cast("long"), u.cast("double"), tie_term.cast("double"), cap)
