"""Readers for raw line sources and Parquet storage of the raw, fact and quarantine tables."""
