"""Structured Streaming jobs and the keyed tables they keep current."""
