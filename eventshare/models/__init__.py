"""Statistical models of prevalence. Spark scans the data; the driver collects only parameters."""
