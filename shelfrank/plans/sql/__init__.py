"""DuckDB reference implementations of the queries, written for clarity rather than scale.

Each file is named after its query. A first line of the form ``-- uses: a, b`` declares the other
statements that it reads as tables, and the placeholder ``{{a}}`` expands to the full statement for ``a``.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib.resources import files


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _build_dependency_graph(name: str) -> dict[str, list[str]]:
    uses_match = re.match(r"-- uses: (.+)", _read_sql(name))
    dependencies = uses_match[1].split(", ") if uses_match else []
    graph = {name: dependencies}
    for dependency in dependencies:
        graph |= _build_dependency_graph(dependency)
    return graph


def build_statement(name: str) -> str:
    """Build a self-contained statement for query ``name`` over the shop's tables, with dependencies as CTEs."""
    cte_names = TopologicalSorter(_build_dependency_graph(name)).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_read_sql(cte_name)})"
        for cte_name in cte_names
    )
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: build_statement(match[1]),
        f"WITH {ctes}\nSELECT * FROM {name}",
    )
