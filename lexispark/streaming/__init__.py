"""Streaming and resumable ingestion jobs."""
