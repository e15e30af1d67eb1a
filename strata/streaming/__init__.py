"""Structured Streaming jobs: history, marts and bronze landing kept current as extracts arrive."""
