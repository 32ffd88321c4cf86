"""Operators: the HTML parse step, extraction expressions, classification, nested objects, graphs."""
