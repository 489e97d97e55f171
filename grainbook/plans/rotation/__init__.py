"""Crop rotation recommendations and planning."""
