"""Structured Streaming jobs over the monitoring sample feed."""
