"""Prevalence by outlet, actor, code and time of day."""
