"""Collect, validate, process and analyse ranked game ladders with PySpark."""

__version__ = "0.1.0"
