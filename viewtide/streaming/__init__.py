"""Structured Streaming jobs that keep the warehouse up to date."""
