"""Opponent-adjusted team ratings computed on the match graph."""
