"""Small edge-case input tables with nulls, duplicates, malformed data and boundary values."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from eventshare.plans.rankings.jobs import MAIN_RANKING_URL
from tests.support import (
    make_archive_tables,
    make_event,
    make_page,
    make_ranking_html,
    write_tables,
)

_EXTREME_TIMESTAMPS = (
    "00010101000000",
    "15821010120000",
    "18991231235959",
    "99991231235959",
)


def _make_feed(rng: random.Random) -> list[dict]:
    """Generate events with corrupt fields around calendar boundaries and DST transitions."""
    days = [
        "2018-12-01",
        "2019-04-05",
        "2019-05-26",
        "2019-09-06",
        "2019-12-01",
        "2020-05-25",
    ]
    timestamps = [
        datetime.fromisoformat(day)
        + timedelta(minutes=rng.choice([0, 7, 15]) + 360 * step)
        for day in days
        for step in range(30)
    ]
    invalid_ts = [
        None,
        "",
        "202005",
        "20200230120000",
        "2020-05-26",
        " 20200526",
        "２０２００５２６",
    ]
    edge_case_ts = [
        "20200526",
        "20200526240000",
        "20200526120060",
        "20190527x",
        "20190908003000",
    ]
    countries = ["USA", "USA", "NZL", "NZL", "FRA", "usa", "USA ", "", "É", "𝔸", None]
    urls = [
        "http://A.example:80/x",
        "https://a.example?q",
        "https://",
        "HTTP://b.example",
        None,
    ]
    reported_dates = [
        "20200527",
        "2019-05-28",
        "2019-0528",
        "20190229",
        "19200101",
        None,
    ]
    rows = []
    for _ in range(1500):
        article_url = f"https://c{rng.randrange(3)}.example/{rng.randrange(99)}"
        row = make_event(
            rng.choice(timestamps).isoformat(),
            rng.choice(countries),
            rng.choice(["036", "043", "36", "036 ", "0361", "010", "011", "", None]),
            actor2countrycode=rng.choice(countries),
            actor1name=rng.choice(
                [" padded ", 'a "b", c\\', "two\nlines", "Ünï", "", None]
            ),
            eventrootcode=rng.choice(["01", "03", "3", "--", "03\n", None]),
            nummentions=rng.choice(
                ["0", "7", "999999999", "1000000000", "-1", "4.0", "", None]
            ),
            sqldate=rng.choice(reported_dates),
            sourceurl=rng.choice([*urls, "", article_url]),
        )
        if rng.random() < 0.3:
            random_ts = f"{rng.choice(timestamps):%Y%m%d%H%M%S}"
            row["dateadded"] = rng.choice(
                [random_ts, random_ts, rng.choice(invalid_ts + edge_case_ts)]
            )
        rows.append(row)
    rows += [
        make_event("2020-05-26", dateadded=ts, sqldate=ts[:8])
        for ts in _EXTREME_TIMESTAMPS
    ]
    rows += [
        make_event("2020-05-30 23:59:59.999999", globaleventid=key)
        for key in (-1, 2**63 - 1)
    ]
    revised_rows = [
        {**row, "segment_ts": row["segment_ts"] + timedelta(365), "eventcode": None}
        for row in rows[:60]
    ]
    return rows + revised_rows + rows[:40] + [rows[0]] * 700


def _make_archive() -> dict[str, list[tuple]]:
    """Build archive tables from deliberately malformed daily files."""
    header = "GLOBALEVENTID,DATEADDED,Actor1CountryCode,EventCode,Actor1Name,AvgTone"
    lines = [
        '1,20200526000000,USA,036,"a, ""b""\\",-1.5',
        '01,20200527,NZL,010,"",1e3',
        ",20200526000000,NZL,043, x ,",
        '2,20200526000000,USA,036,x,1,"cut off',
        '2,20200526000000,USA,036,"cut off,1',
        "3,20200526000000,USA",
        "",
        header,
        *(f"4,{ts},USA,036,x,1" for ts in _EXTREME_TIMESTAMPS),
    ]
    return make_archive_tables(
        {
            "events_20200526.csv": [header, *lines, lines[0]],
            "events_20190527.csv": [
                '"eventcode",Extra,dateadded,ACTOR1COUNTRYCODE',
                "036,,20190527,USA",
                "044,,20190527,NZL",
            ],
            "events_20190528.csv": ["DATEADDED,Actor1CountryCode", "20190528,USA"],
            "events_20200527.csv": [None, *lines],
            "events_20200528.csv": [header],
            "events_20170101.csv": [None],
            "events_20200230.csv": [header, *lines],
            "events_20200529.csv.tmp": [header, *lines],
        }
    )


def _make_pages(rng: random.Random) -> list[tuple]:
    names = [
        "Usland",
        "USLAND",
        "Kiwia",
        "Twin",
        "Nocode",
        "Kiwía",
        "Kiwía",
        "Usl",
        "",
        "x" * 9,
    ]
    fetch_times = [
        "2019-05-27 06:00",
        "2019-05-27 06:20",
        "2019-05-27 06:40",
        "2019-12-03",
        "2020-05-26",
    ]
    pages = []
    for page_id in rng.sample(range(1000), 60):
        sections = {
            title: [
                (rng.choice(names), rng.choice(["1", ".5", "n/a"])) for _ in range(size)
            ]
            for title, size in (
                ("High", rng.choice([0, 2, 7])),
                ("Low", rng.choice([0, 0, 6])),
            )
        }
        html = rng.choice([make_ranking_html(**sections)] * 4 + [None, "<p>Busy"])
        url = rng.choice([MAIN_RANKING_URL, f"https://site{rng.randrange(8)}.example"])
        pages.append(make_page(page_id, url, rng.choice(fetch_times), html))
    pages.append(
        make_page(
            1001,
            MAIN_RANKING_URL,
            "1969-12-31",
            make_ranking_html(Old=[("Kiwia", "1")]),
        )
    )
    return [
        *pages,
        make_page(1000, MAIN_RANKING_URL, "2020-05-28", make_ranking_html(High=[])),
    ]


def write_edge_case_tables(data_dir: Path) -> str:
    """Write all edge-case input tables to ``data_dir`` and return its path."""
    rng = random.Random(7)
    anchor_date = date(2020, 5, 30)
    countries = ["USA", "NZL", "USA", None]
    return write_tables(
        data_dir,
        feed_events=_make_feed(rng),
        **_make_archive(),
        ranking_pages=_make_pages(rng),
        country_names=[
            ("Usland", "USA"),
            ("usland", "USA"),
            ("Kiwia", "NZL"),
            ("Kiwia", None),
            ("Twin", "FRA"),
            ("TWIN", "NZL"),
            ("Nocode", None),
            ("Oz", "AUS"),
        ],
        event_codes=[
            ("036", "03"),
            ("0361", "036"),
            ("010", "011"),
            ("011", "010"),
            ("043", "043"),
            ("36", "011"),
            ("99", None),
        ],
        studies=[
            (1, anchor_date, 2, 3, 2, 3, ["036", None, "036"], countries),
            (2, anchor_date, 3, 2, 1, 4, ["010"], countries),
            (3, date(2020, 7, 1), 30, 2, 365, 3, [], countries),
            (4, anchor_date, 5, 1, 365, 2, ["036"], []),
            (5, anchor_date, 0, 1, 0, 1, ["036"], countries),
            (6, None, 1, 1, 1, None, None, countries),
        ],
    )
