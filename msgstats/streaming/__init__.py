"""Structured Streaming jobs: continuous ingest, running outcome counts, scoring and word statistics."""
