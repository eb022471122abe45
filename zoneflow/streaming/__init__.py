"""Structured Streaming jobs over the results topic."""
