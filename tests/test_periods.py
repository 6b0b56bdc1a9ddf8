from datetime import date, timedelta

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from eventshare import Calendar
from eventshare.operators import periods
from eventshare.runtime import create_local_dataframe
from eventshare.settings import CALENDAR_SIZES
from eventshare.spans import coalesce_spans, group_consecutive_days
from tests.support import assert_rows

calendars = st.builds(
    Calendar,
    anchor_day=st.dates(date(2020, 2, 20), date(2020, 3, 20)),
    slice_days=st.integers(1, 4),
    slices_per_block=st.integers(1, 4),
    block_every_days=st.integers(1, 20),
    block_count=st.integers(1, 4),
)


def _expected_calendar_rows(calendar: Calendar) -> list[tuple]:
    """Build (day, block, slice, slice start) rows by iterating backwards from the anchor day."""
    rows = []
    for block_index in range(calendar.block_count):
        slice_end = calendar.anchor_day - timedelta(
            block_index * calendar.block_every_days
        )
        for slice_index in range(calendar.slices_per_block):
            days = [
                slice_end - timedelta(offset) for offset in range(calendar.slice_days)
            ]
            rows += [(day, block_index, slice_index, min(days)) for day in days]
            slice_end = min(days) - timedelta(1)
    return rows


def test_default_calendar_accounts_for_leap_year():
    assert Calendar().spans() == [
        (date(2018, 12, 3), date(2019, 5, 31)),
        (date(2019, 12, 3), date(2020, 5, 30)),
    ]


@pytest.mark.parametrize("size", CALENDAR_SIZES)
def test_sizes_below_one_are_rejected(size):
    with pytest.raises(ValueError, match=size):
        Calendar(**{size: 0})


@given(calendars)
def test_days_are_deduplicated_across_overlapping_blocks(calendar):
    assert calendar.days() == sorted(
        {row[0] for row in _expected_calendar_rows(calendar)}
    )
    assert group_consecutive_days(calendar.days()) == calendar.spans()


@settings(max_examples=15, deadline=None)
@given(calendars)
@example(Calendar(date(2020, 3, 1), 2, 3, 2, 2))
def test_block_and_slice_assignment_matches_reference_calendar(spark, calendar):
    day_rows = [
        (calendar.anchor_day - timedelta(offset),) for offset in range(-25, 100)
    ]
    days_df = create_local_dataframe(spark, [*day_rows, (None,)], "event_day date")
    expected = _expected_calendar_rows(calendar)
    period_columns = ("block_index", "slice_index", "slice_start")

    assert_rows(
        periods.assign_blocks(days_df, calendar).select("event_day", *period_columns),
        expected,
    )
    assert_rows(
        periods.assign_slices(days_df, calendar).select("event_day", "slice_start"),
        {(row[0], row[3]) for row in expected},
    )
    assert_rows(
        periods.expand_slices(periods.create_calendar_df(spark, calendar)).select(
            *period_columns
        ),
        {row[1:] for row in expected},
    )


def test_coalesce_spans_merges_shortest_gaps_first():
    def may_span(start_day: int, end_day: int) -> tuple[date, date]:
        return date(2020, 5, start_day), date(2020, 5, end_day)

    spans = [
        may_span(20, 21),
        may_span(1, 5),
        may_span(2, 3),
        may_span(6, 6),
        may_span(9, 10),
    ]
    assert coalesce_spans(spans, 9) == [
        may_span(1, 6),
        may_span(9, 10),
        may_span(20, 21),
    ]
    assert coalesce_spans(spans, 2) == [may_span(1, 10), may_span(20, 21)]
    assert coalesce_spans([], 2) == []
