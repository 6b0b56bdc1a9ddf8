"""Intermediate analysis steps, for tracing an unexpected result back to its source rows."""
