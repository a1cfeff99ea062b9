"""Structured Streaming jobs over the transaction feed, requests and the scoring log."""
