"""Readers and writers for tables, CSV files, exports and stored results."""
