"""The fifteen standard reports.

Each report takes a model and its own parameters. Rows are aggregated by id before names are joined
in, and every ranking ends with a tie-breaker so that the top-k cutoff is deterministic.
"""
