"""Scalar column expressions. All are built-in Spark expressions (no Python UDFs)."""
