"""Structured Streaming ingestion of rating files as they land."""
