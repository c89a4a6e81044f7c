"""Names that describe the study data model.

The wide sample sheet carries one row per delivered sample. Its study columns
are the subject attributes, the sample attributes and one count column per
core population; delivery columns describe when and how the row arrived.
"""

from __future__ import annotations

# The five core populations counted on every sample, in display order.
CORE_POPULATIONS: tuple[str, ...] = ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")

# Subject attributes repeated on each of a subject's rows.
SUBJECT_ATTRIBUTES: tuple[str, ...] = ("project", "condition", "age", "sex", "treatment", "response")

# The fifteen study columns of the wide sheet, in load order.
STUDY_COLUMNS: tuple[str, ...] = (
    "project",
    "subject",
    "condition",
    "age",
    "sex",
    "treatment",
    "response",
    "sample",
    "sample_type",
    "time_from_treatment_start",
) + CORE_POPULATIONS

# Study columns that storage requires to be present (response may be unknown).
REQUIRED_COLUMNS: tuple[str, ...] = tuple(c for c in STUDY_COLUMNS if c != "response")

# Integer-typed study columns.
INTEGER_COLUMNS: tuple[str, ...] = ("age", "time_from_treatment_start") + CORE_POPULATIONS

# Columns added by the delivery process, not part of the study record.
DELIVERY_COLUMNS: tuple[str, ...] = ("batch", "collected_at", "received_at", "note")

# Allowed codes, compared exactly (case and white space count).
ALLOWED_SEX: tuple[str, ...] = ("M", "F")
ALLOWED_RESPONSE: tuple[str, ...] = ("yes", "no")

# The two arms of the responder comparison: responders first.
RESPONDER_ARMS: tuple[str, str] = ("yes", "no")

# Significance level of the comparison (strict p < alpha, unadjusted).
DEFAULT_ALPHA = 0.05
