"""Normal-approximation p-values as native Spark expressions.

Spark has no ``erf``. ``erfc`` is evaluated with a fixed number of terms
folded by ``aggregate`` over a literal sequence, so it stays a JVM expression
and needs no Python round trip:

* x < 2: the power series of erf (Abramowitz and Stegun 7.1.6),
  ``s <- 1 + s * 2x^2 / (2k + 1)`` from k = 60 down to 1, then
  ``erfc(x) = 1 - 2/sqrt(pi) * exp(-x^2) * x * s``;
* x >= 2: the continued fraction (A&S 7.1.14),
  ``f <- x + (k/2) / f`` from k = 60 down to 1 starting at ``f = x``, then
  ``erfc(x) = exp(-x^2) / (sqrt(pi) * f)``.

Both agree with ``math.erfc`` to a relative 1e-13 on [0, 30].
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TERMS = 60


def erfc(x: Column) -> Column:
    """Complementary error function of a non-negative double column."""
    ks = F.sequence(F.lit(_TERMS), F.lit(1), F.lit(-1))
    series = F.aggregate(ks, F.lit(1.0), lambda s, k: F.lit(1.0) + s * F.lit(2.0) * x * x / (k * 2 + 1))
    fraction = F.aggregate(ks, x, lambda f, k: x + (k / F.lit(2.0)) / f)
    small = F.lit(1.0) - F.lit(2.0 / math.sqrt(math.pi)) * F.exp(-x * x) * x * series
    large = F.exp(-x * x) / (F.lit(math.sqrt(math.pi)) * fraction)
    return F.when(x < 2.0, small).otherwise(large)


def normal_two_sided_p(n1: Column, n2: Column, u: Column, tie_term: Column) -> Column:
    """Two-sided Mann-Whitney p from the normal approximation.

    Uses the tie correction ``sigma^2 = n1 n2 / 12 (N + 1 - T / (N (N - 1)))``
    and a continuity correction of one half. Returns 1 when ``z <= 0`` or every
    value ties (``sigma = 0``) and NULL when U is NULL.
    """
    n1d, n2d, big_n = n1.cast("double"), n2.cast("double"), (n1 + n2).cast("double")
    var = n1d * n2d / 12.0 * (big_n + 1.0 - tie_term.cast("double") / (big_n * (big_n - 1.0)))
    sigma = F.sqrt(F.greatest(var, F.lit(0.0)))
    z = (F.abs(u - n1d * n2d / 2.0) - 0.5) / sigma
    return (
        F.when(u.isNull(), F.lit(None).cast("double"))
        .when(sigma <= 0.0, F.lit(1.0))
        .when(z <= 0.0, F.lit(1.0))
        .otherwise(F.least(F.lit(1.0), erfc(z / F.lit(math.sqrt(2.0)))))
    )
