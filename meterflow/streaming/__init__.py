"""Structured Streaming jobs that keep the batch tables up to date as deliveries arrive."""
