"""Reference DuckDB SQL for the jobs with exact results, written against views named after the input tables.

The queries live in a ``sql`` directory next to their jobs. They favour clarity over speed and share no
code with the jobs, so they can independently verify results on any sample that fits on one machine.
"""

import re
from importlib import resources

_SQL_DIRS = ("plans/sql", "plans/sql/shared", "streaming/sql")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")
_COMMENT = re.compile(r"^\s*--.*\n", re.MULTILINE)


def load_sql(name: str) -> str:
    """Load the named query, recursively replacing each ``{{other}}`` include with the query of that name."""
    for sql_dir in _SQL_DIRS:
        sql_file = resources.files("duewatch").joinpath(sql_dir, f"{name}.sql")
        if sql_file.is_file():
            sql = _COMMENT.sub("", sql_file.read_text()).strip()
            return _INCLUDE.sub(lambda match: load_sql(match[1]), sql)
    raise KeyError(f"No SQL definition is named {name}")
