"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each `.sql` file sits next to the code it describes. It is written for clarity and omits the library's scalability
optimisations, so it serves as both documentation and an independent check. A file may select from the input
tables and from any other file by name.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_sql_definition(name: str) -> bool:
    return name in _load_sql_statements()


def sql_definition(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with its dependencies inlined as CTEs."""
    statements = _load_sql_statements()
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements[current])
        dependencies[current] = sorted(statements.keys() & set(sources))
        pending += dependencies[current]
    ctes = (
        f"{cte_name} AS (\n{statements[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
