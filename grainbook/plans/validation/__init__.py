"""Completeness and constraint checks for a migrated database."""
