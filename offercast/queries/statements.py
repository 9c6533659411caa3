"""Independent DuckDB SQL reference implementations of the queries, over the same tables.

Each ``sql/<name>.sql`` file contains one ``SELECT``. It may reference other files by name; these
dependencies are prepended as common table expressions (CTEs).
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def names() -> list[str]:
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def load_statement(name: str) -> str:
    """Return the named SQL statement with its transitive dependencies included as CTEs."""
    sql_by_name = {
        sql_name: (_SQL_DIR / f"{sql_name}.sql").read_text() for sql_name in names()
    }
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[current])
        dependencies[current] = [source for source in sources if source in sql_by_name]
        pending += [
            source for source in dependencies[current] if source not in dependencies
        ]
    ctes = [
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
