"""Scalar functions that build Spark column expressions. Arguments are column names or SQL expressions."""
