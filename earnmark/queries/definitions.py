"""Reference implementations of the queries in plain DuckDB SQL over the same tables.

The files in ``sql/`` favour clear correctness over performance, and the tests compare the Spark
jobs against them. A file may select from another by name. It may also use a ``{name}`` placeholder
to inline the other query, which is then evaluated against the tables in the enclosing scope.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a reference SQL definition."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql_definition(name: str) -> str:
    """Return the query as a self-contained SQL statement, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency not in ctes and has_sql_definition(dependency):
                add_cte(dependency)
        ctes[cte_name] = re.sub(
            r"\{([a-z_]+)\}", lambda match: load_sql_definition(match[1]), sql
        )

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
