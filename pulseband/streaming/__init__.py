"""Structured Streaming jobs whose results are independent of micro-batch boundaries and restarts."""
