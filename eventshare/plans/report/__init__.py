"""The core analysis, from daily prevalence to the similarity report."""
