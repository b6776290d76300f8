"""Reference SQL definitions of the queries, run in DuckDB over views named `book_<table>`.

The statements favour clarity over scalability, using OR joins, windows over a whole book and recursion.
They define the expected results that the Spark code is tested against. A file can depend on others by
listing them in a `-- uses:` line.
"""

import re
from functools import cache
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_statements() -> dict[str, str]:
    subject_dirs = [entry for entry in files(__package__).iterdir() if entry.is_dir()]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for subject_dir in subject_dirs
        for file in subject_dir.iterdir()
        if file.name.endswith(".sql")
    }


def list_definition_names() -> list[str]:
    return sorted(_load_sql_statements())


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = _USES_PATTERN.search(_load_sql_statements()[name])
    dependencies = [
        dep
        for direct_dep in (uses_match[1].split(", ") if uses_match else [])
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement for the definition `name`, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
