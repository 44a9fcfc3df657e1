"""Declared schemas, table readers and the ingest/cleaning of raw deliveries."""
