"""Reference definitions of each query, written in DuckDB SQL over the input tables.

The definitions live in the ``sql`` directory next to the code they describe. They share no logic
with it, so the tests use them as an independent oracle. A ``-- uses: <name>`` line
includes another definition as a CTE of that name.
"""

import re
from pathlib import Path


def list_definition_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql_definition(name: str) -> str:
    """Load the named definition as a single statement, with its dependencies inlined as CTEs."""
    sql = list_definition_files()[name].read_text(encoding="utf-8")
    dependencies = re.findall(r"^-- uses: (\w+)$", sql, flags=re.MULTILINE)
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{dependency} AS (\n{load_sql_definition(dependency)})"
        for dependency in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
