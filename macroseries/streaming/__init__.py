"""Structured Streaming jobs: ingestion of landed responses and table monitors."""
