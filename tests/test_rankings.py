import random
from datetime import datetime, timedelta
from functools import cache

import pytest

from eventshare import RankingLayout
from eventshare.operators import timeline
from eventshare.operators.country_names import find_closest_spellings
from eventshare.operators.ranking_history import RankingHistory
from eventshare.operators.sections import get_latest_snapshots
from eventshare.plans.rankings import jobs
from eventshare.runtime import create_local_dataframe
from eventshare.sources.tables import PAGE_SCHEMA
from tests.support import (
    assert_rows,
    make_page,
    get_physical_plan,
    make_ranking_html,
    write_tables,
)

HTML = make_ranking_html(
    High=[("Alpha", "0.91"), ("Beta &amp; Co", "0.95"), ("Gamma", "n/a")],
    Empty=[],
    Low=[("Delta", "0.40")],
)


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    pages = [
        make_page(1, "a", "2020-01-01", HTML),
        make_page(2, "a", "2020-01-02", make_ranking_html(High=[])),
    ]
    return write_tables(tmp_path_factory.mktemp("pages"), ranking_pages=pages)


@pytest.mark.parametrize(
    ("mode", "n", "section", "names"),
    [
        ("all", 0, None, {"Alpha", "Beta & Co", "Gamma", "Delta"}),
        ("top", 1, None, {"Alpha", "Delta"}),
        ("bottom", 2, None, {"Beta & Co", "Gamma", "Delta"}),
        ("bottom", 9, 2, {"Delta"}),
        ("top", 9, 1, set()),
        ("top", 0, None, set()),
        ("bottom", -1, None, set()),
    ],
)
def test_entries_are_selected_by_position(spark, data, mode, n, section, names):
    entries_df = jobs.ranked_sections(spark, data, mode, n, section)
    assert {row.name for row in entries_df.collect()} == names


def test_unknown_mode_is_rejected(spark, data):
    with pytest.raises(ValueError, match="mode"):
        jobs.ranked_sections(spark, data, mode="middle")


def test_empty_sections_preserve_their_index(spark, data):
    assert_rows(
        jobs.section_lists(spark, data).filter("page_id = 1"),
        [
            (1, 0, ["Alpha", "Beta & Co", "Gamma"], [0.91, 0.95, None]),
            (1, 1, [], []),
            (1, 2, ["Delta"], [0.4]),
        ],
    )


def test_empty_latest_fetch_falls_back_to_previous_snapshot(spark, data):
    assert jobs.ranked_country_codes(spark, data).count() == 4


def test_ranking_layout_is_configurable(spark, tmp_path):
    html = "<ul></ul><table><tr><td colspan=2>Tier<tr><td>7.5<td>Alpha<tr><td>Note"
    data_dir = write_tables(
        tmp_path, ranking_pages=[make_page(1, "a", "2020-01-01", html)]
    )
    layout = RankingLayout(heading_span=2, name_cell=1, score_cell=0)
    assert_rows(
        jobs.ranked_sections(spark, data_dir, layout=layout),
        [(1, 0, 0, "Alpha", 7.5, "7.5")],
    )


@cache
def _edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a) + len(b)
    return min(
        _edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
        _edit_distance(a[1:], b) + 1,
        _edit_distance(a, b[1:]) + 1,
    )


@pytest.mark.parametrize("max_edits", [0, 1, 3])
def test_fuzzy_join_matches_brute_force_edit_distance(spark, max_edits):
    rng = random.Random(max_edits)
    names, spellings = (
        {"".join(rng.choices("abé𝔸", k=rng.randrange(11))) for _ in range(count)}
        for count in (250, 40)
    )
    best_matches = {
        name: min((_edit_distance(name, spelling), spelling) for spelling in spellings)
        for name in names
    }
    matches_df = find_closest_spellings(
        create_local_dataframe(spark, [(name,) for name in names], "name string"),
        create_local_dataframe(
            spark, [(spelling,) for spelling in spellings], "spelling string"
        ),
        max_edits,
    )
    expected = [
        (name, spelling, edits)
        for name, (edits, spelling) in best_matches.items()
        if edits <= max_edits
    ]
    assert_rows(matches_df, expected)


def _random_timestamps(rng: random.Random, count: int) -> list[datetime]:
    minutes = {rng.choice([0, 600, 9000]) + rng.randrange(200) for _ in range(count)}
    return [
        datetime(2019, 9, 7, 22) + timedelta(minutes=minute)
        for minute in sorted(minutes)
    ]


def test_next_time_crosses_hour_and_day_boundaries(spark):
    times = _random_timestamps(random.Random(1), 60)
    times_df = create_local_dataframe(
        spark, [(time,) for time in times], "time timestamp_ntz"
    )
    assert_rows(
        timeline.with_next_time(times_df, [], "time", "next"),
        zip(times, [*times[1:], None]),
    )


def test_as_of_join_selects_latest_version_at_or_before_timestamp(spark):
    rng = random.Random(2)
    times = _random_timestamps(rng, 300)
    start_times = _random_timestamps(rng, 30)
    times_df = create_local_dataframe(
        spark, [(time,) for time in times], "time timestamp_ntz"
    )
    versions_df = create_local_dataframe(
        spark, [(start,) for start in start_times * 2], "valid_from timestamp_ntz"
    )
    expected = [
        (time, max((s for s in start_times if s <= time), default=None))
        for time in times
    ]
    assert_rows(timeline.with_version_as_of(times_df, "time", versions_df), expected)


def test_as_of_join_handles_large_version_gaps_without_explode(spark):
    start_times = [
        datetime(1000, 1, 1),
        datetime(2020, 3, 5),
        datetime(2020, 3, 9),
        datetime(9999, 1, 1),
    ]
    times = [
        datetime(999, 1, 1),
        datetime(2020, 3, 4),
        datetime(2020, 3, 5),
        datetime(2021, 1, 1),
    ]
    times_df = create_local_dataframe(
        spark, [(time,) for time in times], "time timestamp_ntz"
    )
    versions_df = create_local_dataframe(
        spark, [(start,) for start in start_times], "valid_from timestamp_ntz"
    )
    result_df = timeline.with_version_as_of(times_df, "time", versions_df)
    assert_rows(result_df, zip(times, [None, *start_times[:3]]))
    assert "Generate" not in get_physical_plan(result_df)


def test_snapshot_fallback_skips_any_number_of_empty_fetches(spark):
    empty_html = make_ranking_html(High=[])
    pages = [
        make_page(n, "a", f"2020-01-{n:02}", HTML if n < 4 else empty_html)
        for n in range(1, 30)
    ]
    pages += [
        make_page(40, "b", "2020-01-01", empty_html),
        make_page(41, "c", "2020-01-01", HTML),
    ]
    latest_df = get_latest_snapshots(create_local_dataframe(spark, pages, PAGE_SCHEMA))
    assert_rows(latest_df.select("url", "page_id"), [("a", 3), ("c", 41)])


def january(day: int) -> datetime:
    return datetime(2020, 1, day)


@pytest.mark.parametrize(
    "batches",
    [
        [[0, 1, 2, 3], [4, 5, 6], [0, 1, 2, 3]],
        [[6, 3, 0], [5, 4, 2, 1]],
        [[2], [6], [0, 1], [3], [5], [4], [6]],
    ],
)
def test_history_merge_is_idempotent_and_order_independent(spark, tmp_path, batches):
    baseline_html = make_ranking_html(High=[("A", "1"), ("B", "2")], Low=[("A", "9")])
    pages = [
        make_page(0, "u", "2020-01-01", baseline_html),
        make_page(1, "u", "2020-01-02", None),
        make_page(2, "u", "2020-01-03", baseline_html),
        make_page(3, "u", "2020-01-04", make_ranking_html(High=[("Outvoted", "0")])),
        make_page(4, "u", "2020-01-04", make_ranking_html(High=[("A", "1")])),
        make_page(5, "u", "2020-01-05", baseline_html),
        make_page(
            6, "u", "2020-01-06", make_ranking_html(High=[("B", "2")], Low=[("A", "1")])
        ),
    ]
    history = RankingHistory(spark, str(tmp_path))
    for batch in batches:
        history.merge(
            create_local_dataframe(spark, [pages[i] for i in batch], PAGE_SCHEMA)
        )
    assert_rows(
        history.read(),
        [
            ("u", "A", january(1), january(6), "High", "1"),
            ("u", "A", january(6), None, "Low", "1"),
            ("u", "B", january(1), january(4), "High", "2"),
            ("u", "B", january(5), None, "High", "2"),
        ],
    )
