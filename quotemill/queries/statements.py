"""DuckDB SQL reference implementations, used to verify the query results independently.

Each file in ``sql`` defines one relation, which may depend on input tables and other relations.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def load_standalone_sql(name: str, *extra_dirs: Path) -> str:
    """Inline a relation and its dependencies as CTEs. ``extra_dirs`` add or override SQL files."""
    sql_paths = {
        path.stem: path
        for directory in (SQL_FOLDER, *extra_dirs)
        for path in directory.glob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        sql = sql_paths[relation].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in sql_paths and dependency not in ctes:
                add_cte(dependency)
        ctes[relation] = f"{relation} AS (\n{sql})"

    add_cte(name)
    return "WITH {}\nSELECT * FROM {}".format(",\n".join(ctes.values()), name)
