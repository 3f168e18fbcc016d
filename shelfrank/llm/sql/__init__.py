"""DuckDB reference queries for the corpus reports, written for clarity rather than scale."""

from __future__ import annotations

from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the statement in ``<name>.sql``, which queries the corpus tables."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
