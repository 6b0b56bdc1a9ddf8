"""Similarity search across slices, countries and news outlets."""
