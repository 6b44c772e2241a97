"""Structured Streaming jobs over the raw export arriving as files."""
