"""DuckDB SQL reference implementations of the plans, over views named after the tables.

The statements favor clear correctness over scalability; tests compare plan output against them.
A `-- uses: a, b` line declares a statement's dependencies.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def list_statement_names() -> list[str]:
    """Return the sorted names of plans that have a reference SQL statement."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def build_statement(name: str) -> str:
    """Build a plan's SQL statement, including its transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    plan_file = files(__name__) / f"{name}.sql"
    shared_file = files(__name__) / "shared" / f"{name}.sql"
    sql = (plan_file if plan_file.is_file() else shared_file).read_text(
        encoding="utf-8"
    )
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            _collect_dependencies(dependency, ctes)
    ctes.setdefault(name, sql)
