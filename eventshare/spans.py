"""Helpers that group dates into contiguous ranges for filters and messages."""

from collections.abc import Iterable
from datetime import date
from heapq import nlargest
from itertools import chain, pairwise

# An inclusive (start, end) date range.
Span = tuple[date, date]


def group_consecutive_days(days: Iterable[date]) -> list[Span]:
    """Return the start and end of each range of consecutive ``days``, oldest first."""
    ordinals = {day.toordinal() for day in days}
    starts = sorted(date.fromordinal(n) for n in ordinals if n - 1 not in ordinals)
    ends = sorted(date.fromordinal(n) for n in ordinals if n + 1 not in ordinals)
    return list(zip(starts, ends))


def coalesce_spans(spans: Iterable[Span], max_spans: int) -> list[Span]:
    """Merge ``spans`` into at most ``max_spans`` covering ranges by closing the shortest gaps."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and (start - merged[-1][1]).days <= 1:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    gaps = [(prev_span[1], next_span[0]) for prev_span, next_span in pairwise(merged)]
    largest_gaps = sorted(
        nlargest(max_spans - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = (
        [merged[0][0], *chain.from_iterable(largest_gaps), merged[-1][1]]
        if merged
        else []
    )
    return list(zip(bounds[::2], bounds[1::2]))


def format_day_ranges(days: Iterable[date]) -> str:
    """Format ``days`` as date ranges, such as ``2020-01-21..2020-01-27, 2020-04-03``."""
    spans = group_consecutive_days(days)
    return ", ".join(
        str(start) if start == end else f"{start}..{end}" for start, end in spans
    )
