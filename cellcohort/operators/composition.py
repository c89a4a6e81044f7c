"""Each population's share of its sample, and the generic share of a group total.

For the wide sheet the sample total is a row-wise sum over the count columns,
computed before the unpivot, so the percentage needs no shuffle at all. The
generic form (any detail rows and group key) aggregates the totals and joins
them back; partial aggregation and AQE's skew-join splitting keep a hot group
from landing in a single task, which a window partitioned by the key would do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcohort.functions.columns import percentage
from cellcohort.study import CORE_POPULATIONS

SUMMARY_ATTRIBUTES: tuple[str, ...] = (
    "project",
    "subject",
    "condition",
    "treatment",
    "response",
    "sex",
    "sample_type",
    "time_from_treatment_start",
)

SUMMARY_COLUMNS: tuple[str, ...] = ("sample", "total_count", "population", "count", "percentage") + SUMMARY_ATTRIBUTES


def row_total(columns: Sequence[str]) -> Column:
    """Sum of the given columns, nulls skipped; NULL when every one is NULL.

    Plain arithmetic, so it compiles into the scan's generated code.
    """
    cols = [F.col(c).cast("long") for c in columns]
    total = sum((F.coalesce(c, F.lit(0).cast("long")) for c in cols[1:]), F.coalesce(cols[0], F.lit(0).cast("long")))
    return F.when(F.coalesce(*cols).isNotNull(), total)


def row_non_null(columns: Sequence[str]) -> Column:
    """How many of the given columns are not NULL."""
    return sum((F.col(c).isNotNull().cast("long") for c in columns), F.lit(0).cast("long"))


def with_core_total(current: DataFrame, populations: Sequence[str] = CORE_POPULATIONS) -> DataFrame:
    """Add ``total_count``: the row's population counts summed, nulls skipped."""
    return current.withColumn("total_count", row_total(populations))


def sample_totals(current: DataFrame, populations: Sequence[str] = CORE_POPULATIONS) -> DataFrame:
    """One row per current sample: ``total_count`` and ``n_counted`` non-null counts."""
    return current.select(
        "sample",
        row_total(populations).alias("total_count"),
        row_non_null(populations).alias("n_counted"),
    )


def unpivot_counts(sheet: DataFrame, ids: Sequence[str], populations: Sequence[str] = CORE_POPULATIONS) -> DataFrame:
    """Turn the count columns into rows of (ids..., population, count); nulls are kept."""
    return sheet.unpivot(list(ids), list(populations), "population", "count")


def frequency_summary(
    current: DataFrame, populations: Sequence[str] = CORE_POPULATIONS, attributes: Sequence[str] = SUMMARY_ATTRIBUTES
) -> DataFrame:
    """One row per current sample and population with count, total and percentage.

    ``percentage = round(100 * count / total_count, 6)``, halves away from zero,
    NULL when the count is NULL or the total is 0 or NULL. Totals cover the
    listed populations of the sample and are computed before any filter on
    population, so a later population filter does not change them.
    ``attributes`` are carried along from the sheet.
    """
    wide = with_core_total(current, populations)
    long = unpivot_counts(wide, ("sample", "total_count", *attributes), populations)
    return long.select(
        "sample",
        "total_count",
        "population",
        F.col("count").cast("long").alias("count"),
        percentage("count", "total_count").alias("percentage"),
        *attributes,
    )


def share_of_total(
    detail: DataFrame,
    keys: Sequence[str],
    value: str,
    total_name: str = "group_total",
    share_name: str = "share",
    places: int = 6,
) -> DataFrame:
    """Every detail row with its group's total of ``value`` and its share in percent.

    The total skips NULLs and is NULL when every value of the group is NULL; the
    share is ``round(100 * value / total, places)``, NULL for a NULL value or a
    zero or NULL total. Keys with a NULL part form their own group, as in SQL
    ``GROUP BY``.
    """
    totals = detail.groupBy(*keys).agg(F.sum(value).alias(total_name))
    cond = [detail[k].eqNullSafe(totals[k]) for k in keys]
    joined = detail.join(totals, cond, "inner").select(detail["*"], totals[total_name])
    return joined.withColumn(share_name, percentage(value, total_name, places))
