"""Graph analysis of meetings between actors."""
