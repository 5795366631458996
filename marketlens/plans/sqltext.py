"""SQL statements that state what the queries return, for checking them.

The statements are written for DuckDB over the same tables registered as
views under their names. Each lives in ``sql/<name>.sql`` beside the query
code.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The statement ``sql/<name>.sql`` without a trailing semicolon."""
    text = resources.files("marketlens.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    return text.strip().rstrip(";")
