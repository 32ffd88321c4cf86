"""Column helpers: Python-compatible stripping, NA tokens, text times, global ranking."""
