"""Structured Streaming jobs over the response feed."""
