"""Readers and writers for source tables, CSV and JSON files, live feeds and published snapshots."""
