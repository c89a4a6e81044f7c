"""The generic operators applied to an order-lines table.

These show that the comparison, share and box operators take any table and
any column names: quantities of finished against open lines per return flag,
each line's share of its order, and quantity distributions per flag and status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcohort.operators.boxplot import box_statistics
from cellcohort.operators.compare import compare_groups
from cellcohort.operators.composition import share_of_total as share_of_group_total
from cellcohort.sources.tables import read_table


def compare_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank test of line quantity, finished (F) against open (O) lines, per return flag."""
    lines = read_table(spark, data_dir, "lineitem").where(F.col("l_quantity").isNotNull())
    stats = compare_groups(lines, ["l_returnflag"], "l_linestatus", "l_quantity", ("F", "O"), places=None)
    return stats.select(
        "l_returnflag",
        F.col("n1").alias("n_first"),
        F.col("n2").alias("n_second"),
        "u",
        "tie_term",
        "p_value",
        "significant",
    )


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order line's share of its order's extended price, in percent."""
    lines = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_linenumber", "l_extendedprice")
    out = share_of_group_total(lines, ["l_orderkey"], "l_extendedprice")
    return out.select("l_orderkey", "l_linenumber", "l_extendedprice", "group_total", "share")


def box_summary_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot numbers of line quantity per return flag and line status."""
    lines = read_table(spark, data_dir, "lineitem")
    return box_statistics(lines, ["l_returnflag", "l_linestatus"], "l_quantity")
