"""Reference SQL (DuckDB dialect) stating what a job returns, one file per job.

Each file reads the tables as views named after them. The test suite runs the
SQL and the Spark job on the same tables and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return out
