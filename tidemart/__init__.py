"""Incremental staging tables, a governed revenue mart and usage analytics on PySpark."""

__version__ = "0.1.0"
