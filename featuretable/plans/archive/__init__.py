"""Ingestion of raw CSV files from local offices, where headers vary between files."""
