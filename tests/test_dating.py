"""Test event date recovery by plurality vote over each row's four candidate dates."""

from datetime import date

from eventshare.operators.prevalence import daily_counts
from eventshare.plans.ingest.jobs import recover_event_days
from eventshare.sources.results import ResultStore
from eventshare.sources.tables import read_feed
from tests.support import assert_rows, make_event, write_tables


def may(day: int) -> date:
    return date(2020, 5, day)


def make_dated_event(
    date_added: str | None, url_path: str, reported_date: str | None
) -> dict:
    url = f"https://news.example{url_path}"
    return make_event(
        "2020-05-03 12:00", dateadded=date_added, sourceurl=url, sqldate=reported_date
    )


def test_recovery_uses_plurality_vote_with_priority_tiebreak_and_writes_usable_table(
    spark, tmp_path
):
    misdated_event = make_dated_event("20100101000000", "/2020/05/03/a", "2020-05-03")
    rows = [
        misdated_event,
        misdated_event,
        make_dated_event("20200501000000", "/2020/05/03/a", "20200501"),
        make_dated_event("junk", "/2020/05/02/a", "20200504"),
        make_dated_event(None, "/2020/02/30/2020/05/02/a", " 20200502"),
        make_dated_event("20200501", "/2020/05/02/", "20200502"),
    ]
    data = write_tables(tmp_path, feed_events=rows)
    output = str(tmp_path / "out")
    assert_rows(
        recover_event_days(spark, data, output).drop("globaleventid", "segment_ts"),
        [
            *[(date(2010, 1, 1), may(3), may(3), 3)] * 2,
            (None, may(2), may(2), 1),
            (None, None, may(3), 1),
            (may(1), may(2), may(2), 2),
        ],
    )
    events = ResultStore(spark, output).read("events")
    assert_rows(events.drop("event_day", "votes"), read_feed(spark, data).collect())
    assert_rows(
        daily_counts(events, ["036"], ["USA"], day_column="event_day"),
        [(may(1), "USA", 1, 0), (may(2), "USA", 2, 0), (may(3), "USA", 3, 0)],
    )
