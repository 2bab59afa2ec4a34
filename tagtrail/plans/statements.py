"""Load each query's DuckDB reference SQL, which reads from views named after the input tables."""

from __future__ import annotations

import re
from pathlib import Path

# A statement declares its dependencies in a line such as "-- uses: first, second".
USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> list[str]:
    return sorted(path.stem for path in Path(__file__).parent.glob("*/*.sql"))


def load_statement(name: str) -> str:
    """Return the SQL in ``<name>.sql`` with its dependencies included as common table expressions."""
    sql_by_name: dict[str, str] = {}
    _collect_dependencies(name, sql_by_name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, sql_by_name: dict[str, str]) -> None:
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    for line in USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            if dependency not in sql_by_name:
                _collect_dependencies(dependency, sql_by_name)
    sql_by_name[name] = sql
