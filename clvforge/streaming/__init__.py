"""Structured Streaming jobs: continuous feed ingest and running customer-day state."""
