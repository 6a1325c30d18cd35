"""Runnable jobs: each takes a Spark session and a folder of Parquet tables.

Every job reads the pipeline's tables (listings, raw_posts, landing_lines,
manifests, prices, communities) from ``tables_dir`` and returns a DataFrame.
Jobs that write do so under a new folder inside the cluster's shared
checkpoint folder and return what they read back.

Where a result can be stated in SQL, a ``.sql`` file of the same name next
to the job's module computes it in DuckDB over the same tables, for tests.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def reference_sql(name: str) -> str | None:
    """The DuckDB SQL stating what job ``name`` returns, if there is one."""
    path = _SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def reference_sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
