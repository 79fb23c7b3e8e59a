"""Small helpers for building inputs and comparing results."""

import json
import math
import tracemalloc
from collections.abc import Callable
from datetime import date
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from duewatch.definitions import load_sql
from duewatch.functions.dates import Period


def read_table(data_dir: Path, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def read_frame(data_dir: Path, name: str) -> pd.DataFrame:
    return read_table(data_dir, name).to_pandas()


def append_table_file(data_dir: Path, name: str, rows: pa.Table) -> None:
    """Append ``rows`` to a table in ``data_dir`` as a new Parquet part file."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def create_data_dir(data_dir: Path, **tables: pa.Table) -> str:
    for name, rows in tables.items():
        append_table_file(data_dir, name, rows)
    return str(data_dir)


def filter_by_period(rows: pd.DataFrame, period: Period) -> pd.DataFrame:
    return rows[rows.pdate.between(period.start or date.min, period.end or date.max)]


def read_output(output_dir: Path, name: str) -> pd.DataFrame:
    return pq.read_table(Path(output_dir, name)).to_pandas()


def report(output_dir: Path, name: str) -> dict:
    return json.loads(Path(output_dir, f"{name}.json").read_text())


def as_pandas(df: DataFrame, *index: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    assert not index or not pdf.duplicated(list(index)).any()
    return pdf.set_index(list(index)).sort_index() if index else pdf


def run_sql_definition(name: str, data_dir: Path) -> pa.Table:
    """Run a SQL definition in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(load_sql(name)).to_arrow_table()


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(
        zip(*(table[name].to_pylist() for name in columns), strict=True), key=sort_key
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match in any order, comparing doubles with a relative tolerance of 1e-9."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    for actual_row, expected_row in zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns), strict=True
    ):
        mismatches = {
            name: pair
            for name, *pair in zip(columns, actual_row, expected_row, strict=True)
            if not _values_match(*pair)
        }
        assert not mismatches, f"{mismatches} in row {actual_row}"


def measure_peak_memory(func: Callable[[], object]) -> int:
    """Return the peak memory, in bytes, allocated by Python and NumPy while running ``func``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
