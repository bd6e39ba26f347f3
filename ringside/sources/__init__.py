"""Readers and writers for input tables, page snapshots, CSV files and change logs."""
