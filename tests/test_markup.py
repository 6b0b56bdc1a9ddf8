"""Tests for parsing table rows from HTML. The malformed markup is synthetic."""

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from eventshare.sources.markup import ranking_rows

LIST = "<ul><li>Key</ul>"
TABLE = "<table><tr><td>x</td></tr></table>"


def cells(html: str | None) -> list[list[str]]:
    return [row["cells"] for row in ranking_rows(html)]


@pytest.mark.parametrize(
    "before",
    [
        LIST,
        "<UL><LI>Key</UL>",
        f"{LIST} some text <!-- <p> -->",
        f"<p>Intro{LIST}",
        f"<ul><li>{LIST}",
        f"{LIST}</span>",
        f"<body>{LIST}</body>",
        f"{LIST}<td>",
        "<span><ul><li>a</span></ul>",
        "<b><ul><li>a</b></ul>",
        "<p><ul><li>a</p></ul>",
        "<li><ul></li></ul>",
        f"{LIST}</template>",
    ],
)
def test_table_directly_after_unordered_list_is_parsed_as_ranking(before):
    assert cells(before + TABLE) == [["x"]]


@pytest.mark.parametrize(
    "before",
    [
        "",
        "</ul>",
        "<ol><li>Key</ol>",
        "<ul><li>Key",
        f"<nav>{LIST}</nav>",
        "<div><ul><li>Key</div>",
        f"{LIST}<p>See also",
        f"{LIST}<br>",
        f"{LIST}</p>",
        f"{LIST}<div>",
        f"{LIST}<script></script>",
        f"<!-- {LIST} -->",
        f"<span>{LIST}</span>",
        f"<template>{LIST}</template>",
        f"{LIST}<template></template>",
        f"<template>{LIST}",
        f"<script>'{LIST}'</script>",
    ],
)
def test_non_ranking_tables_are_ignored(before):
    assert cells(before + TABLE) == []


@pytest.mark.parametrize(
    ("inside", "expected"),
    [
        ("<tr><td>a<td>b<tr><td>c", [["a", "b"], ["c"]]),
        ("<tr><th>h<td>a<th>i</th><tr><th>only", [["a"], []]),
        ("<td>a</tr><td>b", [["a"], ["b"]]),
        ("<caption>c</caption><thead><tr><td>a<tbody><td>b", [["a"], ["b"]]),
        (
            "<tr><td> a&nbsp;\n <b>b</b>c &amp;amp; &#246;</td>stray<td>",
            [["a bc &amp; ö", ""]],
        ),
        ('<tr><td><a title="1 > 0">a</a> < b<!-- <td> --></th>c', [["a < bc"]]),
        ("<tr><td>a<script>'<td>'</script><style>b</style>", [["a"]]),
        ("<tr><td>a<table><tr><td>b</table>c<td>d", [["abc", "d"], ["b"]]),
        ("<tr><td>a</div></ul><td>b", [["a", "b"]]),
        ("<tr><td>1<td>2</thead><td>Name<td>0.9", [["1", "2", "Name", "0.9"]]),
        ("<tr><td>a</caption>b</colgroup></col></tfoot><td>c", [["ab", "c"]]),
        ("<tr><td>a</tbody><td>b", [["a"], ["b"]]),
        (
            "<thead><tr><td>a</tbody><td>b</thead><td>c</thead><td>d",
            [["a", "b"], ["c", "d"]],
        ),
        ("<tr><td>a</tr><template><tr><td>b</template><tr><td>c", [["a"], ["c"]]),
        ("<tr><td>a<template>b<template><td></template></table></template>c", [["ac"]]),
        ("<tr><td>a</td></tr><table><tr><td>decoy", [["a"]]),
        ('<tr><td>a<td class="cut > off', [["a"]]),
        ("<tr><td>a<!-- <tr><td>never closed", [["a"]]),
    ],
)
def test_cell_parsing_matches_browser_behaviour(inside, expected):
    assert cells(f"<div>{LIST}<table>{inside}") == expected


def test_raw_colspan_values_are_preserved():
    row_html = """<td COLSPAN=5><td title="colspan=5"><td colspan='05'>"""
    row_html += '<td data-colspan=5 colspan = "4">'
    assert ranking_rows(f"{LIST}<table>{row_html}")[0]["spans"] == [
        "5",
        None,
        "05",
        "4",
    ]


def test_null_html_returns_no_rows():
    assert cells(None) == []


TAGS = ["ul", "table", "tr", "td", "th", "b"]
HTML_FRAGMENTS = [
    f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")
] + '<!-- --> < > " = x'.split()


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    for row in ranking_rows(f"{LIST}<table>{''.join(fragments)}"):
        assert len(row["cells"]) == len(row["spans"])


@pytest.mark.parametrize(
    "piece",
    [
        "<a ",
        '<a b="',
        "<!--",
        "<script ",
        "<b></i>",
        "<td><table>",
        "<i><ul></i>",
        "<li><q>",
    ],
)
def test_pathological_html_is_parsed_in_linear_time(piece):
    start = time.process_time()
    ranking_rows(f"{LIST}<table><td>{piece * 60_000}")
    assert time.process_time() - start < 5
