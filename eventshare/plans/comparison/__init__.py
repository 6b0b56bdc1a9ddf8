"""Year-on-year comparisons."""
