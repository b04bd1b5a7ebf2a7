"""Independent DuckDB reference SQL that defines the expected result of each query.

Each package stores its reference queries in `sql/<name>.sql`. A query can select from others by
name, declaring them as dependencies in a `-- uses: first, second` line. A `table=query` entry
substitutes that query for a source table in all subsequent queries.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_reference_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_reference_sql(name: str) -> str:
    """Return a self-contained query over the source tables, with dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                table, _, override = dependency.partition("=")
                add_cte(override or table)
                ctes.setdefault(table, f"FROM {override}")
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
