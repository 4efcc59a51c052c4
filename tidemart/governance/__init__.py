"""Column classification and tag-based masking."""
