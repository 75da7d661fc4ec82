"""Readers and writers for delimited text, JSON Lines, landing folders and stored Parquet tables."""
