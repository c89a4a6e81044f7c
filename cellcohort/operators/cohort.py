"""Cohort selection on study rows.

Condition and treatment match on their Unicode lower case and sample type on
its upper case, with white space kept (so ``' melanoma'`` is another value).
Response, sex and population compare exactly. Output keeps stored spellings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcohort.study import RESPONDER_ARMS


@dataclass(frozen=True)
class Cohort:
    """A cohort of study rows.

    ``condition`` and ``treatment`` are compared with the lower-cased column,
    ``sample_type`` with the upper-cased column; ``None`` places no condition.
    ``arms`` restricts the response to those exact values (``None``: any,
    NULL included). ``time`` restricts ``time_from_treatment_start``.
    """

    condition: str | None = "melanoma"
    treatment: str | None = "miraclib"
    sample_type: str | None = "PBMC"
    arms: tuple[str, ...] | None = RESPONDER_ARMS
    time: int | None = None

    def predicate(self) -> Column:
        """The row filter: a plain conjunction, so simple parts reach the Parquet scan.

        It can be NULL for rows with NULL attributes; ``where`` drops those.
        Use :meth:`flag` where the result is kept as a column value.
        """
        parts: list[Column] = []
        if self.condition is not None:
            parts.append(F.lower("condition") == self.condition.lower())
        if self.treatment is not None:
            parts.append(F.lower("treatment") == self.treatment.lower())
        if self.sample_type is not None:
            parts.append(F.upper("sample_type") == self.sample_type.upper())
        if self.arms is not None:
            parts.append(F.col("response").isin(*self.arms))
        if self.time is not None:
            parts.append(F.col("time_from_treatment_start") == self.time)
        if not parts:
            return F.lit(True)
        pred = parts[0]
        for p in parts[1:]:
            pred = pred & p
        return pred

    def flag(self) -> Column:
        """Whether a row is in the cohort, false (never NULL) for rows with NULL attributes."""
        return F.coalesce(self.predicate(), F.lit(False))

    def select(self, df: DataFrame) -> DataFrame:
        return df.where(self.predicate())


# The responder comparison cohort: melanoma, miraclib, PBMC, known response, all time points.
RESPONDER_COHORT = Cohort()

# The baseline subset: the same condition, treatment and material at time 0, any response.
BASELINE_COHORT = Cohort(arms=None, time=0)


def cohort_keys(df: DataFrame) -> DataFrame:
    """Add the case-folded cohort keys the filters match on."""
    return df.withColumns(
        {
            "condition_key": F.lower("condition"),
            "treatment_key": F.lower("treatment"),
            "sample_type_key": F.upper("sample_type"),
        }
    )
