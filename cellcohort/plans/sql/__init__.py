"""DuckDB SQL stating what some jobs return, used to test the Spark jobs.

Each ``<name>.sql`` file reads the delivered tables as views named after them
(``cell_count``, ``panel_counts``, ``population_panel``, ``lineitem``) and
returns the rows the job of the same name must return.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text of ``<name>.sql`` in this folder."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all SQL files in this folder."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
