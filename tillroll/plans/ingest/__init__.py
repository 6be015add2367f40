"""Ingest source files into tables and quarantine invalid records."""
