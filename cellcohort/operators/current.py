"""One current row per sample: a later delivery replaces an earlier one.

A sample can arrive more than once: as an identical copy in the same delivery
or as a re-send in a later batch. The current row is the one with the latest
``received_at``; rows of one sample at one instant are identical copies.

Rows cross the network once, by sample, and one sort per task brings a sample's
deliveries together. Every column is an aggregate of its own, so columns that a
caller does not use are never read or moved.

A cohort filter passed as ``where`` empties the other rows before they travel: of
those only the sample and the instant are needed, to tell whether they replace a
cohort row. Because copies are identical, it does not matter which of them is kept.
Sample ids are nearly unique, so the shuffle is not skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def current_rows(
    sheet: DataFrame,
    where: Column | None = None,
    key: str = "sample",
    order: str = "received_at",
) -> DataFrame:
    """Each key's row with the greatest ``order`` value, all columns unchanged.

    ``where`` restricts the result to current rows that satisfy it.
    """
    others = [c for c in sheet.columns if c not in (key, order)]
    rows = sheet.where(F.col(key).isNotNull() & F.col(order).isNotNull())
    if where is not None:
        rows = rows.withColumn("_chosen", F.coalesce(where, F.lit(False)))
        rows = rows.select(key, order, "_chosen", *[F.when(F.col("_chosen"), F.col(c)).alias(c) for c in others])
        others.append("_chosen")
    latest = [F.max_by(c, order).alias(c) for c in others]
    current = rows.repartition(key).groupBy(key).agg(F.max(order).alias(order), *latest)
    return (current if where is None else current.where("_chosen")).select(*sheet.columns)


def current_rows_in_order(sheet: DataFrame, key: str = "sample", order: str = "received_at") -> DataFrame:
    """The rows of :func:`current_rows`, ordered by key over all partitions.

    Rows are dealt by ranges of the key, which brings a key's rows together as well, so
    one shuffle serves both the reduction and the order. All columns of ``sheet`` travel.
    """
    others = [c for c in sheet.columns if c not in (key, order)]
    rows = sheet.where(F.col(order).isNotNull()).repartitionByRange(key)
    latest = rows.groupBy(key).agg(F.max(F.struct(order, *others)).alias("_row"))
    return latest.select(key, "_row.*").select(*sheet.columns).sortWithinPartitions(key)


def current_with_deliveries(sheet: DataFrame, key: str = "sample", order: str = "received_at") -> DataFrame:
    """Current rows plus ``n_deliveries`` (rows, copies included) and ``first_<order>``."""
    stats = sheet.groupBy(key).agg(
        F.max(order).alias(order),
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min(order).alias(f"first_{order}"),
    )
    current = sheet.join(stats, [key, order], "inner").dropDuplicates([key, order])
    return current.select(*sheet.columns, "n_deliveries", f"first_{order}")
