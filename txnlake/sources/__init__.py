"""Readers and writers: Parquet tables, CSV exports and event envelopes."""
