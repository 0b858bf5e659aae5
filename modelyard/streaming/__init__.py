"""Structured Streaming jobs: request scoring and current run metrics."""
