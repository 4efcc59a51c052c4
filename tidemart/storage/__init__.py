"""Parquet tables and scratch space on the shared file system."""
