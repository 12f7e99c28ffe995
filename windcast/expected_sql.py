"""Expected-result SQL of the queries whose result SQL can state.

Each query with expected-result SQL has a ``<query>.sql`` file in the ``sql``
folder beside the module that computes it.  The SQL is written for DuckDB
over the stored tables registered as views under their names; the tests
compare every such query with it.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def sql_files() -> dict[str, Path]:
    """Query name -> its expected-result SQL file."""
    return {p.stem: p for p in sorted(_ROOT.glob("*/sql/*.sql"))}


def load(name: str) -> str:
    return sql_files()[name].read_text()


def all_sql() -> dict[str, str]:
    return {name: path.read_text() for name, path in sql_files().items()}
