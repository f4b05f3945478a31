"""Data quality: export profiling, load audits and model integrity checks."""
