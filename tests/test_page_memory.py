"""Test that page parsing uses bounded memory regardless of the number of pages per task."""

from weakref import WeakValueDictionary

import pytest

from eventshare.operators import sections
from eventshare.plans.catalog import get_all_jobs
from eventshare.sources import markup
from eventshare.sources.tables import read_pages
from tests.support import assert_rows, make_page, make_ranking_html, write_tables

PAGE_COUNT = 400


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    pages = [
        make_page(
            n,
            f"site {n}",
            "2020-02-01",
            make_ranking_html(High=[(f"Land {n}", str(n))]),
        )
        for n in range(PAGE_COUNT)
    ]
    return write_tables(tmp_path_factory.mktemp("many_pages"), ranking_pages=pages)


@pytest.mark.parametrize("size", [1, 500])
def test_parsed_rows_match_their_page_regardless_of_batch_size(
    spark, data, monkeypatch, size
):
    monkeypatch.setattr(sections, "_BYTES_PER_PARSED_BATCH", size)
    parsed_df = sections.parse_pages(read_pages(spark, data))
    expected = [(n, f"site {n}", f"Land {n}") for n in range(PAGE_COUNT)]
    assert_rows(parsed_df.selectExpr("page_id", "url", "rows[1].cells[2]"), expected)


@pytest.mark.parametrize(
    ("job", "rows_per_page"),
    [
        ("section_bounds", 1),
        ("ranked_sections", 1),
        ("ranking_history", 1),
        ("section_lists", 1),
        ("html_table_rows", 2),
        ("section_top_n", 1),
        ("suggest_country_matches", 1),
        ("score_readings", 1),
        ("project_cells", 1),
        ("ranked_country_codes", 1),
    ],
)
def test_python_workers_do_not_retain_parsed_pages(
    spark, data, monkeypatch, job, rows_per_page
):
    original_parse, state = markup.ranking_rows, {}

    class Rows(list):
        """A list subclass that supports weak references."""

    def tracked_parse(html):
        live_results = state.setdefault("alive", WeakValueDictionary())
        if len(live_results) > 1:
            raise RuntimeError("earlier pages are still held as Python objects")
        live_results[html] = rows = Rows(original_parse(html))
        return rows

    monkeypatch.setattr(markup, "ranking_rows", tracked_parse)
    assert len(get_all_jobs()[job](spark, data).collect()) == PAGE_COUNT * rows_per_page


@pytest.fixture(scope="module")
def long_pages(spark, tmp_path_factory):
    """Write about 4 MB of synthetic HTML per core and return the data directory and page count."""
    filler_html = f"<p>{'filler ' * 30_000}</p>"
    pages = [
        make_page(
            n,
            f"site {n}",
            "2020-02-01",
            filler_html + make_ranking_html(High=[(f"Land {n}", str(n))]),
        )
        for n in range(20 * spark.sparkContext.defaultParallelism)
    ]
    return write_tables(
        tmp_path_factory.mktemp("long_pages"), ranking_pages=pages
    ), len(pages)


@pytest.mark.parametrize(
    ("job", "rows_per_page"),
    [
        ("ranked_sections", 1),
        ("ranking_history", 1),
        ("section_lists", 1),
        ("html_table_rows", 2),
        ("section_top_n", 1),
        ("suggest_country_matches", 1),
        ("score_readings", 1),
        ("project_cells", 1),
        ("ranked_country_codes", 1),
    ],
)
def test_html_arrow_batch_size_is_bounded(
    spark, long_pages, monkeypatch, job, rows_per_page
):
    data_dir, page_count = long_pages
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 2 << 20:
            raise RuntimeError(f"a worker was sent {batch.nbytes} bytes at once")
        return batch

    def checked_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", checked_map_in_arrow)
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    assert (
        len(get_all_jobs()[job](spark, data_dir).collect())
        == page_count * rows_per_page
    )
