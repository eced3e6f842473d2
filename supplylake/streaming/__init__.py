"""Structured Streaming jobs. Late data is never dropped, and results are independent of arrival order and batching."""
