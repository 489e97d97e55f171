"""Spark jobs for a farm cooperative: yields, settlements, crop planning, audit and database migration."""

__version__ = "0.1.0"
