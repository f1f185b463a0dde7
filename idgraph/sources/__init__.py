"""Readers and writers: Parquet tables, landed CSV lines, CSV exports and upserts."""
