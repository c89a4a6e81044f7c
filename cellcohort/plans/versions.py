"""Publishing study tables as complete versions, and what changes between two of them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcohort.plans.load import TABLE_KEYS, accepted_study
from cellcohort.sources.staging import staged
from cellcohort.sources.store import COMPACT
from cellcohort.sources.tables import cell_count, panel_counts, shared_dir
from cellcohort.sources.versions import publish, read_version
from cellcohort.study import CORE_POPULATIONS

DEFAULT_CUTOFF = "2026-01-01T00:00:00Z"


def store_or_new(spark: SparkSession, store_dir: str | None) -> str:
    """The given folder of versions, else a new one under shared checkpoint storage."""
    return store_dir or shared_dir(spark, "cellcohort", "versions", uuid.uuid4().hex)


def table_changes(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """Records of a study table that only one version holds or that differ between them."""
    keys = TABLE_KEYS[name]
    values = [c for c in new.columns if c not in keys]
    pack = lambda df, side: df.select(*keys, F.struct(F.lit(True).alias("there"), *values).alias(side))
    both = pack(old, "old").join(pack(new, "new"), list(keys), "full")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values]).cast("array<string>"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differing) > 0, "changed")
    rows = both.withColumn("change", change).where("change is not null")
    return rows.select(
        F.lit(name).alias("table_name"),
        F.concat_ws("|", *keys).alias("key"),
        "change",
        F.when(F.col("change") == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )


def core_counts(counts: DataFrame, side: str) -> DataFrame:
    """One row per sample with its core counts; ``<side>_there`` has a bit for each population that is stored."""
    of = lambda p, value: F.when(F.col("population") == p, value)
    stored = [F.coalesce(of(p, F.lit(1 << i)), F.lit(0)) for i, p in enumerate(CORE_POPULATIONS)]
    return counts.groupBy("sample_id").agg(F.bit_or(sum(stored[1:], stored[0])).alias(f"{side}_there"), *[F.max(of(p, F.col("count"))).alias(f"{side}_{p}") for p in CORE_POPULATIONS])


def count_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows of :func:`table_changes` for the long counts.

    A sample's core counts are gathered where they are stored and compared as one row, a
    fifth of the rows to move. Counts of other populations are compared one by one.
    """
    core = F.coalesce(F.col("population").isin(*CORE_POPULATIONS), F.lit(False))
    both = core_counts(old.where(core), "old").join(core_counts(new.where(core), "new"), "sample_id", "full")
    there = lambda side, i: F.coalesce(F.col(f"{side}_there").bitwiseAND(1 << i) > 0, F.lit(False))
    pairs = []
    for i, p in enumerate(CORE_POPULATIONS):
        same = F.col(f"old_{p}").eqNullSafe(F.col(f"new_{p}"))
        change = F.when(there("new", i) & ~there("old", i), "added").when(there("old", i) & ~there("new", i), "removed").when(~same, "changed")
        pairs.append(F.struct(F.lit(p).alias("population"), change.alias("change")))
    found = both.select("sample_id", F.explode(F.filter(F.array(*pairs), lambda pair: pair["change"].isNotNull())).alias("pair"))
    columns = F.when(F.col("pair.change") == "changed", F.array(F.lit("count"))).otherwise(F.array().cast("array<string>"))
    rows = found.select(F.lit("cell_counts").alias("table_name"), F.concat_ws("|", "sample_id", "pair.population").alias("key"), "pair.change", columns.alias("changed_columns"))
    return rows.unionByName(table_changes("cell_counts", old.where(~core), new.where(~core)))


def study_changes(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Every stored record that the version ``new`` adds, removes or changes against ``old``."""
    out = None
    for name in TABLE_KEYS:
        found = count_changes(old[name], new[name]) if name == "cell_counts" else table_changes(name, old[name], new[name])
        out = found if out is None else out.unionByName(found)
    return out


def publish_study_version(spark: SparkSession, data_dir: str, received_before: str = DEFAULT_CUTOFF, store_dir: str | None = None) -> DataFrame:
    """Publish the study as known before an instant, then as known from all rows; return the changes.

    Both versions hold the accepted samples only. Readers see the second one once all
    its tables are written. The changes compare the two stored versions.
    """
    store = store_or_new(spark, store_dir)
    sheet = cell_count(spark, data_dir)
    earlier = publish(spark, accepted_study(sheet.where(F.col("received_at") < F.lit(received_before).cast("timestamp")))[1], store)
    latest = publish(spark, accepted_study(sheet)[1], store)
    return study_changes(read_version(spark, store, earlier), read_version(spark, store, latest))


def panel_status(panel: DataFrame, samples: DataFrame) -> DataFrame:
    """One row per (sample, population) of the panel feed with its latest count, status and reason.

    A pair is rejected when its sample is not stored, its population is a core one
    that the sample already has, or its latest count is missing or negative. The feed is
    dealt by sample, which serves both the search for latest counts and the join.
    """
    latest = panel.repartition("sample").groupBy("sample", "population").agg(F.count(F.lit(1)).alias("n_rows"), F.max(F.struct("batch", "count")).alias("last"))
    stored = samples.select(F.col("sample_id").alias("sample"), F.lit(True).alias("stored"))
    reason = (
        F.when(F.col("stored").isNull(), "foreign_key")
        .when(F.col("population").isin(*CORE_POPULATIONS), "composite_key")
        .when(F.col("last.count").isNull(), "not_null")
        .when(F.col("last.count") < 0, "non_negative")
    )
    rows = latest.join(stored, "sample", "left").withColumn("reason", reason)
    status = F.when(F.col("reason").isNull(), "loaded").otherwise("rejected")
    return rows.select("sample", "population", "n_rows", "last.batch", "last.count", status.alias("status"), "reason")


def load_panel_with_quarantine(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Publish the accepted samples with the acceptable panel counts in one long count table.

    The other pairs go to the table ``panel_quarantine`` of the same version. As every
    run writes a whole version, a rerun leaves the same tables.
    """
    store = store_or_new(spark, store_dir)
    _, tables = accepted_study(cell_count(spark, data_dir))
    status = staged(panel_status(panel_counts(spark, data_dir), tables["samples"]), COMPACT)
    loaded = status.where("status = 'loaded'").select(F.col("sample").alias("sample_id"), "population", "count")
    tables["cell_counts"] = tables["cell_counts"].unionByName(loaded)
    publish(spark, tables | {"panel_quarantine": status.where("status = 'rejected'").drop("status")}, store)
    return status
