"""Reading the wide sample sheet from header CSV text.

Study columns are bound by header name, in whatever order they appear; other
columns are ignored. Every field is read as text first, so a missing-value
token becomes NULL before any cast: empty fields and ``NA``, ``N/A``, ``NaN``,
``null`` and ``None`` (but not ``none``). Integer columns are then cast; text that
is no integer stops the read, and :func:`wide_csv_violations` lists it. Fields are
RFC 4180 quoted (a quote inside a field is doubled) and may span lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cellcohort.study import INTEGER_COLUMNS, STUDY_COLUMNS

# Field texts read as missing values.
MISSING_TOKENS: tuple[str, ...] = ("", "NA", "N/A", "NaN", "null", "None")


#: Holds a line whose number of fields differs from the header's.
MALFORMED = "_malformed_line"


def read_csv_text(spark: SparkSession, path: str, keep_malformed: bool = False) -> DataFrame:
    """Every column of a header CSV as text, white space kept, missing-value tokens as NULL.

    With ``keep_malformed``, the column ``MALFORMED`` has the text of lines with too many
    or too few fields.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    raw = reader.csv(path)
    columns = raw.columns
    if keep_malformed:
        schema = StructType(raw.schema.fields).add(MALFORMED, StringType())
        raw = reader.schema(schema).option("columnNameOfCorruptRecord", MALFORMED).csv(path)
    texts = [F.when(~F.col(f"`{c}`").isin(*MISSING_TOKENS), F.col(f"`{c}`")).alias(c) for c in columns]
    return raw.select(*texts, *([MALFORMED] if keep_malformed else []))


def not_integer(column: str) -> Column:
    """Whether a text column holds something that is no integer."""
    return F.col(column).isNotNull() & F.col(column).try_cast("long").isNull()


def missing_columns(text: DataFrame, columns: Sequence[str] = STUDY_COLUMNS) -> list[str]:
    """Study columns absent from the header."""
    return [c for c in columns if c not in text.columns]


def typed_sheet(text: DataFrame, columns: Sequence[str] = STUDY_COLUMNS, in_place: int | None = None) -> DataFrame:
    """The study columns of a text frame, integer columns as long.

    A sheet without one of the columns is refused. Text that is no integer stops the
    evaluation with an error naming column and text, or reads as ``in_place`` if given.
    """
    absent = missing_columns(text, columns)
    if absent:
        raise ValueError(f"sheet lacks study columns: {', '.join(absent)}")

    def typed(c: str) -> Column:
        if c not in INTEGER_COLUMNS:
            return F.col(c)
        refused = F.raise_error(F.concat(F.lit(f"column {c} of the sheet holds text that is no integer: "), F.col(c)))
        return F.when(not_integer(c), refused if in_place is None else F.lit(in_place)).otherwise(F.col(c).try_cast("long")).cast("long").alias(c)

    return text.select(*map(typed, columns))


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """The fifteen study columns of a header CSV sheet, typed."""
    return typed_sheet(read_csv_text(spark, path))


def wide_csv_violations(text: DataFrame, columns: Sequence[str] = STUDY_COLUMNS) -> DataFrame:
    """Load violations of a text sheet: missing study columns and non-integer integer fields.

    One row per (column_name, rule, value) with ``n_rows``; a missing column
    has a NULL value and zero rows.
    """
    spark = text.sparkSession
    absent = spark.createDataFrame(
        [(c, "missing_column", None, 0) for c in missing_columns(text, columns)],
        "column_name string, rule string, value string, n_rows long",
    )
    ints = [c for c in INTEGER_COLUMNS if c in text.columns]
    if not ints:
        return absent
    bad = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), not_integer(c).alias("hit"))
            for c in ints
        ]
    )
    found = (
        text.select(F.explode(F.filter(bad, lambda o: o["hit"])).alias("o"))
        .groupBy(F.col("o.column_name").alias("column_name"), F.col("o.value").alias("value"))
        .agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
        .select("column_name", F.lit("not_integer").alias("rule"), "value", "n_rows")
    )
    return absent.unionByName(found)
