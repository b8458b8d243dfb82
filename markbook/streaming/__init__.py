"""Structured Streaming jobs over arriving score files and exam records."""
