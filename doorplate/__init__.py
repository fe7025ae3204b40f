"""Prepare a national address gazetteer for address matching, on Spark."""

__version__ = "0.1.0"
