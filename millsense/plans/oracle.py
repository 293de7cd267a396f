"""Reference SQL of the queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file computes the same table as the query of that
name, in plain SQL over views named after the tables (``telemetry``,
``prediction_log``, ...). The test suite runs them in DuckDB as an
independent check of the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("millsense.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load_sql(name: str) -> str:
    """The reference SQL text of a job."""
    return resources.files("millsense.plans").joinpath("sql", f"{name}.sql").read_text()
