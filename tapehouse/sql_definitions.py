"""Reference SQL queries that define each job's expected output, in the DuckDB dialect.

Each query is stored in the ``sql`` directory next to its job. They are written for clarity rather
than scale, and the tests validate the Spark jobs against them.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_CTE_FILES = (
    _PACKAGE_DIR / "market" / "sql" / "market_terms.sql",
    _PACKAGE_DIR / "plans" / "sql" / "warehouse_terms.sql",
)


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as ``trades`` and ``silver``, to make a query self-contained."""
    ctes = ",\n".join(
        path.read_text(encoding="utf-8").rstrip() for path in _SHARED_CTE_FILES
    )
    return f"WITH\n{ctes}\nSELECT * FROM (\n{query}\n)"


def load_sql_definitions() -> dict[str, str]:
    """Load the available reference queries over the raw tables, keyed by job name."""
    return {
        path.stem: with_shared_ctes(path.read_text(encoding="utf-8"))
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
        if path not in _SHARED_CTE_FILES
    }
