"""Reference queries in plain DuckDB SQL, used to validate the results of the Spark jobs.

Each ``<job>.sql`` is stored next to its job's module and expects one view per input table. The
queries define a job's expected output as directly as possible and are not written to scale.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_TABLES_PATH = _PACKAGE_DIR / "shared_tables.sql"


def with_shared_tables(query: str) -> str:
    """Prefix the query with the CTEs shared by the reference queries."""
    return (
        f"{_SHARED_TABLES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"
    )


def load_all() -> dict[str, str]:
    """Load all reference queries as runnable SQL, keyed by job name."""
    return {
        path.stem: with_shared_tables(path.read_text(encoding="utf-8"))
        for path in sorted(_PACKAGE_DIR.rglob("*.sql"))
        if path != _SHARED_TABLES_PATH
    }
