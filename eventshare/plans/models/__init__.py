"""Fitted models of prevalence."""
