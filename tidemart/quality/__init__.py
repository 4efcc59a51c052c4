"""Data quality checks, schema contracts and load audits."""
