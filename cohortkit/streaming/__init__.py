"""Structured Streaming ingestion of chart events."""
