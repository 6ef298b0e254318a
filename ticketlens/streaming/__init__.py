"""Structured Streaming jobs over the ticket change feed."""
