"""Column expressions: surrogate keys, version ids and exact rounded ratios."""
