"""Geospatial jobs for field locations."""
