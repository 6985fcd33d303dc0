"""Reference SQL for validating query results against a second engine.

Each script lives in the ``sql`` directory next to its query and targets DuckDB, using views
named after the raw tables. A script declares its dependencies in a ``-- uses:`` line.

For rounded results, the scripts divide integer hundredths as doubles. This is exact while the
dividend stays below 2 ** 52, which is ample for any dataset validated on a single machine.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_PACKAGES = ("taktline.plans", "taktline.streaming")


def names() -> set[str]:
    """Return the names of all SQL scripts."""
    return set(_load_sql_scripts())


def build_query(name: str) -> str:
    """Build a single ``SELECT`` with the named script and its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_scripts()[cte]})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the script's transitive dependencies in topological order, followed by ``name``."""
    lines = re.findall(r"^-- uses: (.+)$", _load_sql_scripts()[name], re.MULTILINE)
    deps = [
        dep
        for line in lines
        for direct_dep in line.split(", ")
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*deps, name]))


@cache
def _load_sql_scripts() -> dict[str, str]:
    scripts = [
        script for package in _PACKAGES for script in (files(package) / "sql").iterdir()
    ]
    return {
        script.name.removesuffix(".sql"): script.read_text("utf-8")
        for script in scripts
    }
