"""Readers and writers for JSON Lines, Parquet, and tables with atomic updates."""
