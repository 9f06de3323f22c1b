"""Readers for the raw inputs: staged Parquet tables and raw JSON text."""
