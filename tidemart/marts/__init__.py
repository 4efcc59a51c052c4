"""Data marts built from the staging layer."""
