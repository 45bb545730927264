"""Column-expression helpers.  All are built-in Spark expressions (no UDFs)."""
