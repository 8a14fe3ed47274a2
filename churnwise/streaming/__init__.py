"""Streaming ingestion and continuously updated aggregates over feeds of appended files."""
