"""Structured Streaming jobs: the current-orders upsert and the running
monthly revenue totals."""
