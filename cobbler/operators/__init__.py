"""Reusable DataFrame operators: deduplication, per-key merges, quality checks, page parsing."""
