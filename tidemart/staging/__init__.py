"""Staging transformations that cast, clean and deduplicate raw rows by key."""
