"""Reference SQL stating what a query returns, kept beside the query's code.

Each `<query>.sql` file is written for DuckDB over the warehouse tables
registered as views under their own names.  Tests run it next to the Spark
query and compare the two results as multisets.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = [Path(__file__).resolve().parent / name for name in ("operators", "plans", "sources")]


def reference_sql_files() -> dict[str, Path]:
    return {p.stem: p for folder in _FOLDERS for p in sorted(folder.glob("*.sql"))}


def reference_sql(name: str) -> str:
    return reference_sql_files()[name].read_text()


def all_reference_sql() -> dict[str, str]:
    return {name: path.read_text() for name, path in reference_sql_files().items()}
