"""Measure how the share of selected news events changes over time, using Spark."""

from eventshare.settings import Calendar, RankingLayout, Study

__all__ = ["Calendar", "RankingLayout", "Study"]
