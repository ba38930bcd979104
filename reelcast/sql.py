"""Reference SQL queries for the jobs that produce exact results.

The queries use the DuckDB dialect, reference input tables by name, and are stored next to the jobs
as `sql/JOB.sql`. They document the jobs, and the tests compare job output against their results.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_VIEWS_PATH = _PACKAGE_DIR / "plans" / "sql" / "shared_views.sql"


def load_job_statements() -> dict[str, str]:
    """Return a self-contained SQL statement for each job that has one, keyed by job name."""
    files = sorted(set(_PACKAGE_DIR.glob("*/sql/*.sql")) - {_SHARED_VIEWS_PATH})
    return {
        file.stem: f"{_SHARED_VIEWS_PATH.read_text()}\nSELECT * FROM (\n{file.read_text()})"
        for file in files
    }
