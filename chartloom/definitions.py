"""Reference SQL definitions of the job results, in the DuckDB dialect.

Each is an independent implementation of a job's logic that the tests compare the job against.
A job's definition is in `sql/<job>.sql` next to its module. A first line of `-- uses: a, b`
includes shared CTEs from `plans/sql/shared`.
"""

import re
from collections.abc import Callable
from functools import partial
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _collect_shared_ctes(sql: str, ctes: dict[str, str]) -> None:
    for name in (
        name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
    ):
        if name not in ctes:
            cte = (
                files("chartloom.plans")
                .joinpath(f"sql/shared/{name}.sql")
                .read_text("utf-8")
            )
            _collect_shared_ctes(cte, ctes)
            ctes[name] = cte


def get_sql_definition(job: Callable) -> str | None:
    """Return the job's reference query over the landing tables, or None if it has none."""
    job = job.func if isinstance(job, partial) else job
    path = files(job.__module__).joinpath(f"sql/{job.__name__}.sql")
    if not path.is_file():
        return None
    sql = path.read_text("utf-8")
    ctes: dict[str, str] = {}
    _collect_shared_ctes(sql, ctes)
    if not ctes:
        return sql
    with_clause = ",\n".join(
        f"{name} AS MATERIALIZED (\n{cte})" for name, cte in ctes.items()
    )
    return f"WITH {with_clause}\nSELECT * FROM (\n{sql})"
