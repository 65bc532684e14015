"""Column expressions used by the vehicle jobs; all are built-in Spark expressions."""
