"""Structured Streaming jobs: incremental latest-answer upserts and risk monitoring."""
