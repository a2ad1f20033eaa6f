"""Reference implementations of the queries in DuckDB SQL.

The statements favor obvious correctness over performance and share no code with the queries.
They read the input tables as views and may reference each other by file name. Instants are
returned as UTC timestamps.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    filenames = [entry.name for entry in files(__name__).iterdir()]
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return the SQL for statement `name`, including all of its dependencies."""
    return prepend_dependencies(f"SELECT * FROM {name}")


def prepend_dependencies(query: str) -> str:
    """Prepend the statements that `query` depends on, directly or transitively, as CTEs."""
    statement_names, ctes = set(names()), {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in statement_names and name not in ctes:
                cte_sql = (
                    files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
                )
                collect_dependencies(cte_sql)
                ctes[name] = cte_sql

    collect_dependencies(query)
    cte_definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_definitions}\n{query}"
