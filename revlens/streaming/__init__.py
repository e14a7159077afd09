"""Structured Streaming jobs: keyed upserts, running statistics, votes and daily counts."""
