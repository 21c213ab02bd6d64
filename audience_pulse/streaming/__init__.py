"""Structured Streaming jobs: ingest, suppression and continuously updated reports."""
