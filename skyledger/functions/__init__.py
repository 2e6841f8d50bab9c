"""Column expressions for numbers, dates, coordinates and keys, using only built-in Spark functions."""
