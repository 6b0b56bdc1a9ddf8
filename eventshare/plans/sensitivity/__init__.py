"""Sensitivity of the results to analysis parameters and assumptions."""
