"""Crop production jobs: productivity, unit conversions, rankings and data quality checks."""
