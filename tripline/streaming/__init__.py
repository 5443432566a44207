"""Structured Streaming versions of ingestion and the daily summary."""
