"""Data sources and sinks: declared schemas, readers, stored tables and scratch storage."""
