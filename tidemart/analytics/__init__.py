"""Revenue and product usage reports built from staging or mart DataFrames."""
