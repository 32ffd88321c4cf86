"""Structured Streaming jobs over arriving listing and page fetches."""
