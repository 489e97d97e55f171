"""Member account maintenance jobs."""
