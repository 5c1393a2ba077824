"""Readers for Parquet tables, code lists, landing zone files, archives, run logs and source databases."""
