"""Structured Streaming jobs over the order and delivery feeds."""
