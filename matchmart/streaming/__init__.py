"""Structured Streaming versions of the import, load and feed jobs.

Each ``start_`` function returns a running query whose checkpoint is stored next to its tables.
Spark replays interrupted micro-batches, so every sink in this package is idempotent.
"""
