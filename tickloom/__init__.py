"""Batch and streaming market-tick analytics on PySpark."""

__version__ = "0.1.0"
