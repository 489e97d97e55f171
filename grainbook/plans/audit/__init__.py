"""Audit logging and reporting for harvest changes."""
