"""Readers and writers for input tables, CSV exports, models, the audit log and the run log."""
