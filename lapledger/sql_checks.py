"""Loads the DuckDB reference statements that define each query's expected result, independently of the Spark code.

Each statement is a file in the ``sql`` directory next to the query's code. A ``-- uses: a, b`` line declares the other
statements it depends on and reads as relations.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _build_dependency_graph(name: str) -> dict[str, list[str]]:
    uses_match = _USES_PATTERN.search(_load_statements()[name])
    graph = {name: uses_match[1].split(", ") if uses_match else []}
    for dependency in list(graph[name]):
        graph.update(_build_dependency_graph(dependency))
    return graph


def has_check_sql(name: str) -> bool:
    """Return whether a statement with this name exists."""
    return name in _load_statements()


def build_check_sql(name: str) -> str:
    """Build a self-contained query over views named after the input tables, with its dependencies as CTEs."""
    ordered_names = TopologicalSorter(_build_dependency_graph(name)).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in ordered_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
