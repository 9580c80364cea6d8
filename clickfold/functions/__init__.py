"""Column expressions for time periods and dimension values, using only built-in Spark functions."""
