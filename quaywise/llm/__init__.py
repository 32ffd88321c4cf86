"""Operators for preparing text corpora: sharding, encoding, filtering, scoring and deduplication."""
