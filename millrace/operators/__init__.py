"""Reusable table operators: aggregates, ranking, sketches and incremental merges."""
