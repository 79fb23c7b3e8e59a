"""Statistical functions that Spark lacks, or whose built-in versions do not handle constant input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    expr,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from duewatch.functions.values import as_column, clip, quoted

_SERIES_TERMS = 8
_SMALLEST_P_VALUE = 1e-12


def correlation(
    sum_products: Column, sum_squares_x: Column, sum_squares_y: Column
) -> Column:
    """Compute the Pearson correlation from centred sums of products and squares; null if a variable is constant."""
    return clip(
        try_divide(sum_products, sqrt(sum_squares_x * sum_squares_y)), -1.0, 1.0
    )


def digamma(column_name: str) -> Column:
    """Compute the digamma function for a column of values >= 1, accurate to about 1e-11.

    The recurrence relation shifts the argument up by ten, into the range where the asymptotic series is accurate.
    """
    x = f"cast({quoted(column_name)} AS double)"
    z = f"({x} + 10)"
    series = f"ln({z}) - 1 / (2 * {z}) - pow({z}, -2) / 12 + pow({z}, -4) / 120 - pow({z}, -6) / 252"
    return expr(series + "".join(f" - 1 / ({x} + {step})" for step in range(10)))


def kolmogorov_tail(x: Column | str) -> Column:
    """Compute the survival function of the limiting Kolmogorov distribution. Results below 1e-12 become 0.

    The alternating series converges quickly for x >= 1, and its theta-function form for x < 1.
    """
    x = as_column(x)
    term_indices = sequence(lit(1), lit(_SERIES_TERMS))
    alternating_sum = aggregate(
        term_indices,
        lit(0.0),
        lambda acc, k: acc - F.pow(-1.0, k) * exp(-2 * k * k * x * x),
    )
    theta_sum = aggregate(
        term_indices,
        lit(0.0),
        lambda acc, k: acc + exp(-F.pow((2 * k - 1) * math.pi / x, 2) / 8),
    )
    p_value = (
        when(x <= 0, 1.0)
        .when(x < 1, 1 - math.sqrt(2 * math.pi) / x * theta_sum)
        .otherwise(2 * alternating_sum)
    )
    return when(p_value < _SMALLEST_P_VALUE, 0.0).otherwise(p_value)
