"""Integrity rules of the study tables, evaluated as data-quality jobs.

Storage would refuse rows that break a key, a not-null column, a value domain
or the non-negative count rule. Spark tables carry no such constraints, so
each rule is a query returning its violations, and a load proceeds only when
every rule returns nothing.

The jobs avoid shuffling wide or exploded rows: per-row offences are found in
one narrow pass (an array of candidate offences, filtered and exploded, which
is empty for clean rows), key checks aggregate one narrow column, and the
subject checks run on the de-duplicated subject records. Every grouping
aggregates map-side first, so a key holding a large share of the rows does
not land whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcohort.operators.normalize import SUBJECT_RECORD
from cellcohort.study import ALLOWED_RESPONSE, ALLOWED_SEX, CORE_POPULATIONS, REQUIRED_COLUMNS, STUDY_COLUMNS

VIOLATION_COLUMNS: tuple[str, ...] = ("table_name", "rule", "column_name", "key", "n_rows")

# Subject columns storage requires, in check order.
SUBJECT_REQUIRED: tuple[str, ...] = ("project", "condition", "age", "sex", "treatment")
SAMPLE_REQUIRED: tuple[str, ...] = ("sample_type", "time_from_treatment_start")
SUBJECT_ATTRIBUTES: tuple[str, ...] = ("project", "condition", "age", "sex", "treatment", "response")


def _offence(table: str, rule: str, column: str | None, key: Column, when: Column) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(column).cast("string").alias("column_name"),
        key.alias("key"),
        F.coalesce(when, F.lit(False)).alias("hit"),
    )


def bad_sex(c: Column) -> Column:
    """Sex present but not exactly one of the allowed codes."""
    return c.isNotNull() & ~c.isin(*ALLOWED_SEX)


def bad_response(c: Column) -> Column:
    """Response present but not exactly one of the allowed codes."""
    return c.isNotNull() & ~c.isin(*ALLOWED_RESPONSE)


def study_violations(
    sheet: DataFrame,
    populations: Sequence[str] = CORE_POPULATIONS,
    new: Column | None = None,
) -> DataFrame:
    """Every violation of the normalized study tables of ``sheet``.

    One row per (table_name, rule, column_name, key) with ``n_rows`` offending
    rows of that table. With ``new`` (a row condition) an extra boolean
    ``involves_new`` tells whether any offending row satisfies it.
    """
    flag = F.coalesce(new, F.lit(False)) if new is not None else F.lit(False)
    rows = sheet.withColumn("_new", flag)

    # Per-row offences of samples and cell_counts: nulls and negative counts.
    sample_key = F.col("sample")
    offences = [_offence("samples", "not_null", c, sample_key, F.col(c).isNull()) for c in SAMPLE_REQUIRED]
    for p in populations:
        key = F.concat_ws("|", sample_key, F.lit(p))
        offences.append(_offence("cell_counts", "not_null", "count", key, F.col(p).isNull()))
        offences.append(_offence("cell_counts", "non_negative", "count", key, F.col(p) < 0))
    row_level = (
        rows.select(F.explode(F.filter(F.array(*offences), lambda o: o["hit"])).alias("o"), "_new")
        .select("o.table_name", "o.rule", "o.column_name", "o.key", "_new")
        .groupBy("table_name", "rule", "column_name", "key")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max("_new").alias("involves_new"))
    )

    # Repeated samples break the samples key and, five times over, the cell_counts key.
    per_sample = rows.groupBy("sample").agg(F.count(F.lit(1)).alias("n_rows"), F.max("_new").alias("involves_new"))
    repeated = per_sample.where(F.col("n_rows") > 1)
    sample_pk = repeated.select(
        F.lit("samples").alias("table_name"),
        F.lit("primary_key").alias("rule"),
        F.lit(None).cast("string").alias("column_name"),
        F.col("sample").alias("key"),
        "n_rows",
        "involves_new",
    )
    count_pk = repeated.select(
        "sample", F.explode(F.array(*[F.lit(p) for p in populations])).alias("_pop"), "n_rows", "involves_new"
    ).select(
        F.lit("cell_counts").alias("table_name"),
        F.lit("composite_key").alias("rule"),
        F.lit(None).cast("string").alias("column_name"),
        F.concat_ws("|", "sample", "_pop").alias("key"),
        "n_rows",
        "involves_new",
    )

    # Subject rules on the distinct subject records.
    records = rows.groupBy(*SUBJECT_RECORD).agg(F.max("_new").alias("_new"))
    subj_key = F.col("subject")
    subj_offences = [_offence("subjects", "not_null", c, subj_key, F.col(c).isNull()) for c in SUBJECT_REQUIRED]
    subj_offences.append(_offence("subjects", "allowed_values", "sex", subj_key, bad_sex(F.col("sex"))))
    subj_offences.append(_offence("subjects", "allowed_values", "response", subj_key, bad_response(F.col("response"))))
    subj_rows = (
        records.select(F.explode(F.filter(F.array(*subj_offences), lambda o: o["hit"])).alias("o"), "_new")
        .select("o.table_name", "o.rule", "o.column_name", "o.key", "_new")
        .groupBy("table_name", "rule", "column_name", "key")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max("_new").alias("involves_new"))
    )
    subj_pk = (
        records.groupBy("subject")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max("_new").alias("involves_new"))
        .where(F.col("n_rows") > 1)
        .select(
            F.lit("subjects").alias("table_name"),
            F.lit("primary_key").alias("rule"),
            F.lit(None).cast("string").alias("column_name"),
            F.col("subject").alias("key"),
            "n_rows",
            "involves_new",
        )
    )

    out = row_level.unionByName(sample_pk).unionByName(count_pk).unionByName(subj_rows).unionByName(subj_pk)
    out = out.select(*VIOLATION_COLUMNS[:4], F.col("n_rows").cast("long").alias("n_rows"), "involves_new")
    return out if new is not None else out.drop("involves_new")


def check_not_null(sheet: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Per required column: ``n_null`` rows missing it and ``passed`` when none is."""
    counts = sheet.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns])
    long = counts.unpivot([], list(columns), "column_name", "n_null")
    return long.select("column_name", "n_null", (F.col("n_null") == 0).alias("passed"))


def check_primary_key(sheet: DataFrame, key: str = "sample", record: Sequence[str] = STUDY_COLUMNS) -> DataFrame:
    """Keys on more than one row: ``n_rows`` and ``n_distinct`` records among them (nulls equal)."""
    cols = list(dict.fromkeys([key, *record]))
    variants = sheet.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_key = variants.groupBy(key).agg(
        F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_distinct")
    )
    return per_key.where(F.col("n_rows") > 1)


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values (no NULL part) on more than one row, with ``n_rows``."""
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    counts = present.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    return counts.where(F.col("n_rows") > 1)


def check_composite_key(panel: DataFrame, keys: Sequence[str] = ("sample", "population")) -> DataFrame:
    """Panel (sample, population) pairs on more than one row, with distinct values and batch range."""
    grouped = panel.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        (F.count_distinct("count") + F.max(F.col("count").isNull().cast("long"))).cast("long").alias("n_values"),
        F.min("batch").cast("long").alias("min_batch"),
        F.max("batch").cast("long").alias("max_batch"),
    )
    return grouped.where(F.col("n_rows") > 1)


def check_foreign_key(panel: DataFrame, sheet: DataFrame, key: str = "sample") -> DataFrame:
    """Panel samples never delivered in the sheet, with their rows and sorted distinct populations."""
    orphans = panel.join(sheet.select(key).distinct(), key, "left_anti")
    return orphans.groupBy(key).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.array_sort(F.collect_set("population")).alias("populations"),
    )


def check_allowed_values(sheet: DataFrame) -> DataFrame:
    """Sex and response codes outside their domains, with rows and distinct subjects."""
    offences = F.array(
        F.struct(F.lit("sex").alias("column_name"), F.col("sex").alias("value"), bad_sex(F.col("sex")).alias("hit")),
        F.struct(
            F.lit("response").alias("column_name"),
            F.col("response").alias("value"),
            bad_response(F.col("response")).alias("hit"),
        ),
    )
    hits = sheet.select(F.explode(F.filter(offences, lambda o: o["hit"])).alias("o"), "subject")
    return hits.groupBy(F.col("o.column_name").alias("column_name"), F.col("o.value").alias("value")).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), F.count_distinct("subject").cast("long").alias("n_subjects")
    )


def check_non_negative(sheet: DataFrame, panel: DataFrame, populations: Sequence[str] = CORE_POPULATIONS) -> DataFrame:
    """Negative counts per (source, sample, population): rows and the smallest count."""
    wide = sheet.select(
        "sample",
        F.explode(
            F.filter(
                F.array(*[F.struct(F.lit(p).alias("population"), F.col(p).cast("long").alias("count")) for p in populations]),
                lambda o: o["count"] < 0,
            )
        ).alias("o"),
    ).select(F.lit("cell_count").alias("source"), "sample", "o.population", "o.count")
    long = panel.where(F.col("count") < 0).select(
        F.lit("panel_counts").alias("source"), "sample", "population", F.col("count").cast("long")
    )
    return (
        wide.unionByName(long)
        .groupBy("source", "sample", "population")
        .agg(F.count(F.lit(1)).cast("long").alias("n_rows"), F.min("count").alias("min_count"))
    )


def check_subject_consistency(sheet: DataFrame, attributes: Sequence[str] = SUBJECT_ATTRIBUTES) -> DataFrame:
    """Subjects whose rows show more than one attribute combination.

    ``columns`` names the attributes taking more than one value (NULL counts
    as a value), in attribute order; ``n_samples`` counts distinct samples.
    """
    attrs = list(attributes)
    variants = sheet.select("subject", *attrs).distinct()
    # Comparing the ends keeps one row per record, where counting distinct values would make one per attribute.
    differing = [
        (F.coalesce(F.min(a) != F.max(a), F.lit(False)) | (F.count(a).between(1, F.count(F.lit(1)) - 1))).alias(f"_differs_{a}") for a in attrs
    ]
    per_subject = (
        variants.groupBy("subject")
        .agg(F.count(F.lit(1)).cast("long").alias("n_variants"), *differing)
        .where(F.col("n_variants") > 1)
    )
    names = F.filter(
        F.array(*[F.when(F.col(f"_differs_{a}"), F.lit(a)) for a in attrs]), lambda x: x.isNotNull()
    )
    flagged = per_subject.select("subject", "n_variants", names.alias("columns"))
    samples = sheet.join(flagged.select("subject"), "subject", "left_semi").groupBy("subject").agg(
        F.count_distinct("sample").cast("long").alias("n_samples")
    )
    return flagged.join(samples, "subject", "inner")
