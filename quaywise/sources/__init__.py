"""Stored tables: schemas, scans, response acceptance and writers."""
