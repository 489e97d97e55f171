"""Reconciliation jobs that report where and how the source and the migrated target differ."""
