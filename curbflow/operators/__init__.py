"""Reusable DataFrame operators that the reports, graphs and models are built from."""
