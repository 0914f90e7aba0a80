"""Reference SQL definitions of job results, in DuckDB's dialect.

They specify the expected results without regard for scalability, providing an independent check of
the Spark code. Each is stored next to its job as ``NAME.sql``; a ``-- uses: a, b`` line declares its
dependencies.
"""

import re
from collections.abc import Collection
from functools import cache
from pathlib import Path


@cache
def _texts() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str, existing_tables: Collection[str]) -> list[str]:
    if name in existing_tables:
        return []
    if name not in _texts():
        raise KeyError(f"{name} has no SQL definition")
    deps = (
        " ".join(re.findall(r"^-- uses: (.*)", _texts()[name], re.MULTILINE))
        .replace(",", " ")
        .split()
    )
    return [
        *(cte for dep in deps for cte in _resolve_dependencies(dep, existing_tables)),
        name,
    ]


def build_sql_definition(name: str, existing_tables: Collection[str] = ()) -> str:
    """Build a single SQL query for ``name``, inlining definitions as CTEs unless they are in ``existing_tables``."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_texts()[cte]})"
        for cte in dict.fromkeys(_resolve_dependencies(name, existing_tables))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}" if ctes else f"SELECT * FROM {name}"
