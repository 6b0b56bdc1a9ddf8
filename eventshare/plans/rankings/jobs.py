"""Jobs that parse and analyse scraped ranking pages.

A ranking consists of the tables that directly follow a ``ul`` element. Heading rows split it into
sections (tiers), and each row in a section with enough cells is an entry. A snapshot is a page with
at least one entry. Malformed and unrelated pages produce no rows and raise no error.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventshare.operators import sections, tiers
from eventshare.operators.country_names import resolve_names, suggest_matches
from eventshare.operators.incremental import batches
from eventshare.operators.prevalence import flag_events, count_study_events
from eventshare.operators.ranking_history import RankingHistory
from eventshare.runtime import new_output_path
from eventshare.settings import (
    DEFAULT_LAYOUT,
    EVERY_COUNTRY,
    MEETING_CODES,
    RankingLayout,
    Study,
)
from eventshare.sources.tables import read_feed, read_pages, read_table

MAIN_RANKING_URL = "https://atlas.example/lists/standing_of_countries"


def _read_page_sections(
    spark: SparkSession, data_dir: str, layout: RankingLayout
) -> DataFrame:
    return sections.parse_page_sections(
        read_pages(spark, data_dir).select("page_id", "html"), layout
    )


def _read_current_entries(
    spark: SparkSession, data_dir: str, layout: RankingLayout, top_n: int | None = None
) -> DataFrame:
    latest_snapshots = sections.get_latest_snapshots(
        read_pages(spark, data_dir), layout
    )
    entries = sections.select_section_entries(
        latest_snapshots, "all" if top_n is None else "top", top_n or 0
    )
    return resolve_names(entries, read_table(spark, data_dir, "country_names"))


def ranked_sections(
    spark: SparkSession,
    data_dir: str,
    mode: sections.SelectionMode = "top",
    n: int = 5,
    section: int | None = 0,
    layout: RankingLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return the top ``n``, bottom ``n`` or all entries of a section on each page.

    Pass ``section=None`` to select from every section.
    """
    entries = sections.select_section_entries(
        _read_page_sections(spark, data_dir, layout), mode, n, section
    )
    return entries.select(
        "page_id", "section_index", "position", "name", "score", "score_text"
    )


def section_top_n(
    spark: SparkSession,
    data_dir: str,
    n: int = 5,
    layout: RankingLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return the first ``n`` entries per page and section."""
    return ranked_sections(spark, data_dir, "top", n, None, layout)


def section_bottom_n(
    spark: SparkSession,
    data_dir: str,
    n: int = 5,
    layout: RankingLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return the last ``n`` entries per page and section."""
    return ranked_sections(spark, data_dir, "bottom", n, None, layout)


def section_lists(
    spark: SparkSession, data_dir: str, layout: RankingLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return each page's full ranking as an ordered list of names and scores per section."""
    return sections.section_lists(_read_page_sections(spark, data_dir, layout))


def section_bounds(
    spark: SparkSession, data_dir: str, layout: RankingLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the title, row range and entry count of each section on each page."""
    sections_df = sections.explode_sections(
        _read_page_sections(spark, data_dir, layout)
    )
    return sections_df.withColumn("entries", F.expr("bigint(size(entries))"))


def html_table_rows(
    spark: SparkSession, data_dir: str, layout: RankingLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the raw rows and cells of each ranking, for parsing other columns or layouts."""
    return sections.explode_table_rows(read_pages(spark, data_dir), layout)


def ranked_country_codes(
    spark: SparkSession, data_dir: str, layout: RankingLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the name, country code and tier of every entry in each site's latest ranking."""
    return _read_current_entries(spark, data_dir, layout).selectExpr(
        "url",
        "section_index",
        "position",
        "name",
        "title AS classification",
        "country_code",
        "match_status",
    )


def suggest_country_matches(
    spark: SparkSession,
    data_dir: str,
    max_edits: int = 3,
    layout: RankingLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Suggest the closest known country name, by edit distance, for each unmatched name."""
    entries = sections.select_section_entries(
        _read_page_sections(spark, data_dir, layout)
    )
    return suggest_matches(
        entries, read_table(spark, data_dir, "country_names"), max_edits
    )


def section_prevalence(
    spark: SparkSession,
    data_dir: str,
    study: Study = EVERY_COUNTRY,
    layout: RankingLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Compare prevalence across the tiers of each site's latest ranking, per block."""
    daily_df = count_study_events(read_feed(spark, data_dir), study)
    entries = _read_current_entries(spark, data_dir, layout)
    return tiers.compute_section_prevalence(entries, daily_df, study.calendar)


def top_ranked_similarity(
    spark: SparkSession,
    data_dir: str,
    study: Study = EVERY_COUNTRY,
    top_n: int = 5,
    layout: RankingLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Compute year-on-year similarity for the top countries in each site's sections."""
    daily_df = count_study_events(read_feed(spark, data_dir), study)
    entries = _read_current_entries(spark, data_dir, layout, top_n)
    return tiers.compute_ranked_similarity(entries, daily_df, study.calendar)


def ranking_history(
    spark: SparkSession,
    data_dir: str,
    cutoff_dates: Sequence[date] = (date(2020, 1, 1),),
    layout: RankingLayout = DEFAULT_LAYOUT,
    store: str | None = None,
) -> DataFrame:
    """Maintain an SCD Type 2 history of tier and score per site and name.

    Pages are merged in batches, split by fetch date at ``cutoff_dates``. Merges are idempotent.
    """
    history = RankingHistory(
        spark, store or new_output_path(spark, "ranking-history"), layout
    )
    for pages in batches(read_pages(spark, data_dir), "fetched_at", cutoff_dates):
        history.merge(pages)
    return history.read()


def prevalence_by_rank_as_of(
    spark: SparkSession,
    data_dir: str,
    url: str = MAIN_RANKING_URL,
    codes: Sequence[str] = MEETING_CODES,
    layout: RankingLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Compute prevalence by tier, using each country's tier as of the event's delivery time."""
    site_pages = read_pages(spark, data_dir).filter(F.col("url") == url)
    return tiers.compute_prevalence_by_tier_as_of(
        flag_events(read_feed(spark, data_dir), codes),
        sections.parse_snapshots(site_pages, layout),
        read_table(spark, data_dir, "country_names"),
    )
