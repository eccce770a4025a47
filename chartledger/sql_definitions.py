"""Reference SQL definitions (DuckDB dialect) of the query results.

Each package has one file per result in its ``sql`` directory. The files favour clarity over
speed and share no code with the Spark jobs, so the tests use them as an independent oracle. A file
declares its dependencies with ``-- uses: a, b``. The directive ``-- with: table = result``
makes those dependencies read that result instead of an input table.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_WITH_PATTERN = re.compile(r"^-- with: (\w+) = (\w+)$", re.MULTILINE)


def _build_statement(ctes: dict[str, str], final_cte: str) -> str:
    cte_list = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{cte_sql})"
        for cte_name, cte_sql in ctes.items()
    )
    return f"WITH {cte_list}\nSELECT * FROM {final_cte}"


def _resolve_ctes(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(","):
            ctes |= _resolve_ctes(dependency.strip())
    if not (override_match := _WITH_PATTERN.search(sql)):
        return ctes | {name: sql}
    table, replacement = override_match.groups()
    rewritten_ctes = {
        cte_name: re.sub(rf"\b{table}\b", replacement, cte_sql)
        for cte_name, cte_sql in ctes.items()
    }
    return {
        name: _build_statement(
            {replacement: sql_definition(replacement), **rewritten_ctes, name: sql},
            name,
        )
    }


def has_sql_definition(name: str) -> bool:
    """Return whether the named result has a SQL definition."""
    return name in _SQL_FILES


def sql_definition(name: str) -> str:
    """Return a self-contained SQL statement that computes the named result from the input tables."""
    return _build_statement(_resolve_ctes(name), name)
