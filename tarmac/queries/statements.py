"""Reference DuckDB SQL statements that the tests use to verify query results.

Each file in ``sql/`` is a single ``SELECT`` over the input tables. It may also select from other
files by name, declaring those dependencies in a ``-- uses:`` line.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> set[str]:
    """Return the names of all statements."""
    return {path.stem for path in _SQL_DIR.glob("*.sql")}


def load_statement(name: str) -> str:
    """Return the named statement with its transitive dependencies prepended as CTEs."""
    *dependencies, _ = _resolve_dependencies(name)
    if not dependencies:
        return _read_sql_file(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql_file(cte_name)})"
        for cte_name in (*dependencies, name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_read_sql_file(name))
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


def _read_sql_file(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
