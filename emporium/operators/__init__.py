"""Reusable DataFrame operators: dedup, ranking, sessions, runs, lookups, sketches."""
