"""Batch processing of multiple studies in a single run."""
