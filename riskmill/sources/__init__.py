"""Readers and writers for landing tables, delivered files, CSV exports and databases."""
