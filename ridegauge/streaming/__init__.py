"""Structured Streaming versions of the counts and of file ingest."""
