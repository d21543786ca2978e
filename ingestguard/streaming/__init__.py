"""Structured Streaming jobs over a message topic."""
