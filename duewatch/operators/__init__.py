"""Portfolio-agnostic DataFrame operators, parameterized by column names, periods and limits."""
