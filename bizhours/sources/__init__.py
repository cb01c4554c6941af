"""Readers and writers for dumps, tables, CSV reports and job state."""
