"""Structured Streaming jobs over landed download files."""
