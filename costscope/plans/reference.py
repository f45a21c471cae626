"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file beside the plan modules computes the job's result over views named after the
export tables. The test suite runs them with DuckDB on the same Parquet
files and compares the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every .sql file in this package."""
    out = {}
    for entry in resources.files("costscope.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
