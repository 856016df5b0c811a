"""Brute-force DuckDB reference queries for testing job output.

A job's query lives at `sql/<job>.sql` in the job's package and reads the input tables by name.
A `${name}` placeholder inlines another query, or one from `sql/shared`, as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql(name: str) -> str:
    """Load the named query and recursively expand its subquery placeholders."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/**/{name}.sql")
    template = path.read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)}", lambda match: f"(\n{load_sql(match[1])})", template)


def get_job_queries() -> dict[str, str]:
    """Return all available reference queries, keyed by job name."""
    return {
        path.stem: load_sql(path.stem)
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    }
