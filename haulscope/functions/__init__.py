"""Column expressions shared across jobs, using only built-in Spark functions."""
