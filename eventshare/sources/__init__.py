"""Readers and writers: input tables, daily CSV files, stores and published results."""
