"""Load the DuckDB SQL query that is equivalent to a job.

The query is stored in ``<job>.sql`` next to the job's module. An ``-- include: <file>`` directive
is replaced with the contents of that file, resolved relative to the package root, so that queries
can share common table expressions.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"^ *-- include: (\S+)$", re.MULTILINE)


def equivalent_sql(job: Callable) -> str | None:
    """Return the job's SQL, or None if its result is randomized, approximate or model-based."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / f"{job.__name__}.sql"
    return _expand_includes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def _expand_includes(sql: str) -> str:
    def read_include(match: re.Match) -> str:
        return _expand_includes(
            files("haulscope").joinpath(match[1]).read_text("utf-8")
        )

    return _INCLUDE_PATTERN.sub(read_include, sql)
