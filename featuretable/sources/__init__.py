"""Readers for extracts and writers for results, on any file system that Spark supports."""
