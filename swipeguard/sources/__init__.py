"""Readers and writers: input folders, Parquet tables, message topics and databases."""
