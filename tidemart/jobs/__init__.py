"""Self-contained jobs. Each takes a session and a folder of raw tables and returns a DataFrame.

A job that writes tables uses an isolated warehouse under ``spark.checkpoint.dir``, so jobs can run
in any order without affecting a real environment. ``sql/`` contains DuckDB reference queries for
most jobs; the tests compare job output against them.
"""
