"""Data products as DataFrame-to-DataFrame plans, one module per layer or theme.

``sql/`` holds oracle SQL for many of them, written for DuckDB over the raw
tables registered as views under their table names; the test suite runs it as
an independent statement of each result.
"""

from __future__ import annotations

from importlib import resources


def oracle_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text()


def oracle_sql_names() -> list[str]:
    folder = resources.files(__package__) / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
