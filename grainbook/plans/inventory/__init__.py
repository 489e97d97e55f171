"""Inventory reporting jobs."""
