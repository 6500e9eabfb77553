"""Structured Streaming versions of the ingest, alert and report jobs."""
