"""Reference SQL queries for validating job output against a single-node database.

The queries use the DuckDB dialect and live in ``sql`` folders next to the jobs. They prioritize obvious correctness
over performance, and no job runs them.
"""

import re
from functools import cache
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("**/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_spec(name: str) -> bool:
    return name in _load_statements()


def build_spec_sql(name: str) -> str:
    """Build a single query over the input tables, with the named statement and its dependencies as CTEs."""
    statements = _load_statements()
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        if relation not in ctes:
            for dependency in filter(
                has_spec, _RELATION_PATTERN.findall(statements[relation])
            ):
                add_cte(dependency)
            ctes[relation] = f"{relation} AS (\n{statements[relation]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
