"""Structured Streaming versions of ingestion, cleaning, merging and monitoring."""
