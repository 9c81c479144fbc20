"""Reference implementations of the deterministic jobs, in plain DuckDB SQL over the input tables.

The statements favour clarity over scalability and share no logic with the jobs; the tests compare
the two. A file may begin with ``-- uses: a, b`` to reference other files in this directory or in
``shared`` as tables.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"-- uses: (.*)")


def names() -> list[str]:
    """Return the names of the jobs that have a reference SQL statement."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build a job's SQL statement, with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    cte_sql = ",\n".join(
        f"{cte_name} AS (\n{query})" for cte_name, query in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    (path,) = _SQL_DIR.rglob(f"{name}.sql")
    query = path.read_text(encoding="utf-8")
    if uses_match := _USES_PATTERN.match(query):
        for dependency in uses_match[1].split(", "):
            _collect_dependencies(dependency, ctes)
    ctes.setdefault(name, query)
