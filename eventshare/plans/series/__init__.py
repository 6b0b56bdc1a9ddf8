"""Time series analysis of daily prevalence."""
