"""Test that every job expressible in SQL returns the same rows as its SQL definition."""

from importlib import resources
from pathlib import Path

import pytest

from duewatch.cli import discover_jobs
from tests.support import assert_same_rows, run_sql_definition

SQL_DIRS = [
    Path(resources.files("duewatch"), package, "sql")
    for package in ("plans", "streaming")
]
SQL_DEFINITION_NAMES = sorted(
    file.stem for sql_dir in SQL_DIRS for file in sql_dir.glob("*.sql")
)


@pytest.mark.parametrize("name", SQL_DEFINITION_NAMES)
def test_job_matches_sql_definition(spark, data, name):
    assert_same_rows(discover_jobs()[name](spark, data), run_sql_definition(name, data))
