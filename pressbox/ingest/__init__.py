"""Ingest feed records into tables: validate, accept or reject, transform and merge."""
