"""Structured Streaming jobs over the trip message feed."""
