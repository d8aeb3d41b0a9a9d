"""Incremental jobs that follow quarterly file arrivals with Structured Streaming."""
