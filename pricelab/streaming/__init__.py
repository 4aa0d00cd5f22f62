"""Structured Streaming jobs over vendor responses landing as files."""
