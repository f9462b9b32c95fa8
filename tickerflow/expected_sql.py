"""SQL statements that state what a job returns, kept beside each job's code.

Each ``NAME.sql`` file in the package computes the result of the job NAME in
plain SQL over the stored tables registered as views under their own names.
Tests run them in an embedded engine and compare the job's output with them.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_PACKAGE_DIR.rglob("*.sql"))}


def expected_sql(name: str) -> str:
    return sql_files()[name].read_text()


def all_expected_sql() -> dict[str, str]:
    return {name: path.read_text() for name, path in sql_files().items()}
