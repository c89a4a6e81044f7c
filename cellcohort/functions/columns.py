"""Scalar column expressions used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percentage(count: Column | str, total: Column | str, places: int = 6) -> Column:
    """``round(100 * count / total, places)``, halves away from zero.

    Multiplies first, then divides, in floating point. The result is NULL when
    the count is NULL or the total is 0 or NULL, never NaN and never an error.
    """
    c, t = _col(count), _col(total)
    share = F.when(t != 0, F.lit(100.0) * c.cast("double") / t.cast("double"))
    return F.round(share, places)


def rounded(x: Column | str, places: int = 6) -> Column:
    """Round half away from zero to ``places`` decimals (NULL stays NULL)."""
    return F.round(_col(x), places)


def fold_lower(c: Column | str) -> Column:
    """Unicode lower case, white space kept: the key condition and treatment match on."""
    return F.lower(_col(c))


def fold_upper(c: Column | str) -> Column:
    """Unicode upper case, white space kept: the key sample type matches on."""
    return F.upper(_col(c))


def format_two_decimals(x: Column | str) -> Column:
    """Fixed two-decimal text without thousands separators; NULL stays NULL."""
    v = _col(x)
    return F.when(v.isNotNull(), F.format_string("%.2f", v.cast("double")))


def series_label(name: Column | str, arm: Column | str, first: str = "yes") -> Column:
    """Plot label: the name, a newline, then ``resp`` for the first arm or ``non-resp``."""
    return F.concat_ws("\n", _col(name), F.when(_col(arm) == first, "resp").otherwise("non-resp"))
