"""Column expressions shared by the operators. All use built-in Spark functions only."""
