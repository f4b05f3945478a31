"""Readers and writers for CSV exports, Parquet tables and complete models."""
