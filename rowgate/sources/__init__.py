"""Readers and writers: landing CSV lines and the Parquet layers."""
