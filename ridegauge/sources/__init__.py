"""Readers for trip tables, raw CSV lines and CSV files."""
