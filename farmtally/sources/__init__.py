"""Readers and writers for input tables, CSV files and job output tables."""
