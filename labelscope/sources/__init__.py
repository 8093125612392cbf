"""Readers and writers: Parquet tables, LibSVM text, post and incident CSV,
side-output sinks and versioned keyed tables."""
