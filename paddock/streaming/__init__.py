"""Structured Streaming jobs over landed drops."""
