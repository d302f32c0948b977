"""Loads the reference SQL definitions stored alongside the jobs.

They target DuckDB, favour clarity over speed, and expect each input table as a view of the same
name. A definition declares its dependencies with a `-- uses: first, second` line.
"""

from __future__ import annotations

import functools
import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql_definition(name: str) -> bool:
    return name in _load_sql_files()


def build_sql_definition(name: str) -> str:
    """Build a self-contained query for `name`, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} as (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"with {ctes}\nselect * from {name}"


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = _USES_PATTERN.search(_load_sql_files()[name])
    direct_deps = uses_match[1].split(", ") if uses_match else []
    all_deps = [
        dep for direct_dep in direct_deps for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*all_deps, name]))


@functools.cache
def _load_sql_files() -> dict[str, str]:
    package_dir = Path(__file__).parents[1]
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in package_dir.rglob("*.sql")
    }
