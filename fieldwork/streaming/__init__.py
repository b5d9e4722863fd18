"""Incremental jobs: merged deliveries and a Structured Streaming query."""
