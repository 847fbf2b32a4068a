"""Column expressions shared by all models, using only built-in Spark functions."""
