"""Column expressions built from native Spark functions, and conversions between array columns and NumPy."""
