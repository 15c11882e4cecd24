"""Reference SQL texts that state what some jobs compute.

Each ``.sql`` file beside the job modules is plain SQL over the landed tables
(registered as views under their table names) with the jobs' default
parameters.  The test-suite runs them in DuckDB and compares the rows with
the Spark jobs.
"""

from __future__ import annotations

from importlib.resources import files


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` from this package."""
    return files("fundlens.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")
