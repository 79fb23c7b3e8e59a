"""Reference DuckDB queries for the corpus jobs expressible in SQL, using views named after the input tables."""

from importlib import resources


def load_sql(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
