"""Structured Streaming jobs over landed records: running counts and a latest-version table."""
