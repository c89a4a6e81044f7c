"""Column expressions shared by the operators (all JVM-side except exact p)."""

from cellcohort.functions.columns import (
    fold_lower,
    fold_upper,
    format_two_decimals,
    percentage,
    rounded,
    series_label,
)
from cellcohort.functions.stats import erfc, normal_two_sided_p

__all__ = [
    "erfc",
    "fold_lower",
    "fold_upper",
    "format_two_decimals",
    "normal_two_sided_p",
    "percentage",
    "rounded",
    "series_label",
]
