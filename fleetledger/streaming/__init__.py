"""Structured Streaming jobs whose results are independent of late arrival and batch boundaries."""
