"""Structured Streaming ingest of raw event files and stream-maintained hourly aggregates."""
