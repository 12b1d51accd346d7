"""Structured Streaming jobs over the transfer topic."""
