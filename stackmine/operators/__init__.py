"""Reusable DataFrame operators: aggregates, matrices, deduplication, joins."""
