"""DuckDB reference queries that the tests compare with the Spark jobs' results.

Each query is stored in the ``sql`` directory next to its job. It references the input tables by name and
may also use the ``SHARED`` CTEs.
"""

from __future__ import annotations

from pathlib import Path

# Shared CTEs, in dependency order.
SHARED = (
    "common_responses",
    "response_cells",
    "response_columns",
    "harmonised_responses",
    "ticked_choices",
    "language_moves",
    "raked_cells",
)


def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def list_sql_jobs() -> list[str]:
    """List the names of the jobs that have a reference query."""
    return [name for name in _find_sql_files() if name not in SHARED]


def build_statement(job: str) -> str:
    """Build a self-contained reference query for ``job``, including the shared CTEs."""
    queries = {
        name: path.read_text(encoding="utf-8")
        for name, path in _find_sql_files().items()
        if name in (*SHARED, job)
    }
    ctes = ",\n".join(f"{name} AS (\n{queries[name]})" for name in SHARED)
    return f"WITH {ctes}\nSELECT * FROM (\n{queries[job]})"
