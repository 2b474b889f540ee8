"""Structured Streaming ingestion of survey submissions."""
