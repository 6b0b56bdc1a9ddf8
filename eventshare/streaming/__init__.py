"""Structured Streaming jobs. Each stores its output table and checkpoint under the same root."""
