"""Curbflow: analytics for ride-hailing trips and the zones they connect, on Apache Spark."""

__version__ = "0.1.0"
