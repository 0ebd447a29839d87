"""Structured Streaming jobs that keep upserted tables current."""
