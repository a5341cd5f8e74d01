"""Reference implementations of the queries in DuckDB SQL, which the tests use to compute expected results.

Each lives in the `sql` directory of its query's package and can reference the shared definitions as CTEs.
"""

from __future__ import annotations

import re
from importlib.resources import files

# Defined in `drawlake/operators/sql`. Listed in dependency order: each may reference earlier entries.
SHARED_DEFINITIONS = (
    "parsed_lines",
    "storable_lines",
    "decoded_values",
    "decoded_messages",
    "storable_messages",
    "storable_records",
    "encoded_records",
    "dated_rows",
    "distinct_draws",
)


def load_query_sql(package: str, name: str) -> str:
    """Load `<package>/sql/<name>.sql` and prepend the shared definitions it depends on as CTEs."""
    statement = _read_sql_file(package, name)
    ctes: list[str] = []
    for cte_name in reversed(SHARED_DEFINITIONS):
        if re.search(rf"(FROM|JOIN) {cte_name}\b", " ".join([statement, *ctes])):
            ctes.insert(
                0, f"{cte_name} AS (\n{_read_sql_file('drawlake.operators', cte_name)})"
            )
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )


def _read_sql_file(package: str, name: str) -> str:
    return (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
