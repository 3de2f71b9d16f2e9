"""Structured Streaming jobs over dump lines arriving as files."""
