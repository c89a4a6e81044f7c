"""Connected components of links between ids, by alternating star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcohort.sources.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``member`` and ``root`` for every id of ``links`` (columns ``a``, ``b``) that is not its component's smallest.

    Every step hangs ids on the smallest one they know of, until each component is
    a star around its smallest id. Only a count and a checksum reach the driver.
    """
    edges = links.select(F.greatest("a", "b").alias("member"), F.least("a", "b").alias("root")).where("member > root").distinct()
    edges, before = staged(edges), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("member", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        both = edges.union(edges.select("root", "member")).toDF("id", "other")
        nearest = both.groupBy("id").agg(F.least(F.min("other"), F.first("id")).alias("smallest"))
        outer = both.join(nearest, "id").where("other > id").select(F.col("other").alias("id"), "smallest").distinct()
        lowest = outer.groupBy("id").agg(F.min("smallest").alias("lowest"))
        inner = outer.join(lowest, "id").where("smallest <> lowest").select("smallest", "lowest")
        edges = staged(lowest.union(inner).toDF("member", "root").distinct())
