"""Numeric helpers: NaN-to-null normalisation, lenient parsing and safe division."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, rint, try_divide, when

DECIMAL_TEXT = r"\A *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"
INTEGER_TEXT = r"\A *[+-]?\d+ *\z"
INTEGER_TOLERANCE = 1e-12


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def number_sql(name: str) -> str:
    return f"nanvl(cast({quoted(name)} AS double), NULL)"


def number(name: str) -> Column:
    """Cast a column to double and replace NaN with null, because Spark sorts NaN above every number."""
    return expr(number_sql(name))


def double_sql(value: float) -> str:
    """Format a double as a SQL literal without losing precision."""
    return f"double('{float(value)!r}')"


def filled_sql(name: str, fill_value: float) -> str:
    return f"coalesce({number_sql(name)}, {double_sql(fill_value)})"


def filled(fill_values: Mapping[str, float]) -> dict[str, Column]:
    """Cast each named column to double, replacing null and NaN with its fill value."""
    return {name: expr(filled_sql(name, fill)) for name, fill in fill_values.items()}


def filled_array(fill_values: Mapping[str, float]) -> Column:
    """Return the :func:`filled` columns as a single array column."""
    return expr(
        f"array({', '.join(filled_sql(name, fill) for name, fill in fill_values.items())})"
    )


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double. A plain cast would also accept 'NaN', 'inf' and '1d'."""
    return when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    return when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def is_fractional(value: Column, tolerance: float = INTEGER_TOLERANCE) -> Column:
    """Check whether the value differs from the nearest integer by more than ``tolerance``."""
    return F.abs(value - rint(value)) > tolerance


def clip(value: Column | str, lower: float, upper: float) -> Column:
    """Clip a value to a range. Unlike ``greatest`` and ``least``, this preserves nulls."""
    value = as_column(value)
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))
