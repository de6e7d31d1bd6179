"""Reference SQL for the queries, in DuckDB's dialect.

Each package keeps its statements in its ``sql`` directory. They read the tables of a data folder by
name and use ``${other}`` to include another statement. The tests compare every query with its
reference SQL; jobs never run it.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE = re.compile(r"\$\{(\w+)\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether any package contains a SQL statement called ``name``."""
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Load the SQL statement called ``name``, expanding its includes recursively."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: f"\n{load_statement(match[1])}", sql)
