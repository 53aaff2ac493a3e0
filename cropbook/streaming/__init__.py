"""Structured Streaming jobs: continuous ingest and per-day report refresh."""
