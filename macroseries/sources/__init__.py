"""Readers and sinks: stored tables, landed API responses, mart tables and HTTP fetches."""
