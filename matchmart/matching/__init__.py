"""Fuzzy name matching and entity resolution for teams and officials."""
