"""Idempotent, multi-step jobs that build or update a model."""
