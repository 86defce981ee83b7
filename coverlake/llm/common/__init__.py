"""Shared helpers for text operators: row keys, stages, running totals, spans and Arrow batches."""
