"""Plans: the engine's jobs as DataFrame transformations, one module per subject."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """DuckDB SQL stating what the query ``name`` returns, if one is kept beside its code.

    The SQL reads the landed tables as views named after them; the tests run it
    and compare its rows with the Spark result.
    """
    path = resources.files(__name__).joinpath(f"{name}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None
