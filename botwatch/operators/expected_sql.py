"""Expected results, as SQL, of jobs that read stored tables directly: for
DuckDB over the same tables registered as views under their names. Each
``sql/NAME.sql`` states what the job of that name returns."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def expected_sql() -> dict[str, str]:
    """Job name to the SQL of its expected result."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
