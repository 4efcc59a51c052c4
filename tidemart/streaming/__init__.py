"""Structured Streaming versions of the batch loads, and real-time usage metrics."""
