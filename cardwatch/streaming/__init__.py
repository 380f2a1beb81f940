"""Structured Streaming jobs: incremental ingest, running aggregates and scoring."""
