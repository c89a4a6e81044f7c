"""Cohort analytics for per-sample immune cell counts, built on Spark DataFrames.

The package turns a wide sample sheet (one row per delivered sample, subject
attributes repeated, one count column per core population) into validated study
tables, population shares, cohort selections, distributed Mann-Whitney U tests,
exact box-plot statistics and baseline reports.

Layout:

* ``sources``    readers and writers: study tables, CSV sheets, reports
* ``functions``  column expressions: percentages, case keys, erfc, exact p
* ``operators``  reusable DataFrame -> DataFrame building blocks
* ``plans``      the end-to-end jobs a study team runs
* ``streaming``  the same results maintained from a stream of deliveries
"""

from cellcohort.study import CORE_POPULATIONS, STUDY_COLUMNS

__all__ = ["CORE_POPULATIONS", "STUDY_COLUMNS"]
