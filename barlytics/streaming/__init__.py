"""Structured Streaming jobs over landed bar files."""
