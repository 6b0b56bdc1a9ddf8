"""Parse fetched pages into ranking sections and entries.

Each page remains a single row while it is split into sections, so positions come from array order
and require neither a shuffle nor a window.
"""

from collections.abc import Iterator
from functools import reduce
from typing import Literal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from eventshare.functions.evaluation import evaluate_once
from eventshare.functions.numbers import parse_number
from eventshare.runtime import (
    broadcast_if_small,
    checkpoint,
    limit_arrow_batches,
    repartition_across_cores,
)
from eventshare.settings import DEFAULT_LAYOUT, RankingLayout
from eventshare.sources import markup

SelectionMode = Literal["top", "bottom", "all"]

_ROWS_TYPE = "array<struct<cells: array<string>, spans: array<string>>>"
_HAS_ENTRIES_SQL = "exists(sections, section -> size(section.entries) > 0)"
_FALLBACK_GROWTH = 8
_BYTES_PER_HTML_BATCH = 1 << 20
_BYTES_PER_PARSED_BATCH = 1 << 20

cloudpickle.register_pickle_by_value(markup)


def _parse_html_rows(pages: DataFrame) -> DataFrame:
    """Parse ``html`` into ``rows`` while limiting Python worker memory.

    Pages are converted to Arrow one at a time, as Python objects use far more memory than the HTML.
    Input batch size is also capped: by default, Spark would send thousands of pages at once.
    """
    limit_arrow_batches(pages.sparkSession, _BYTES_PER_HTML_BATCH)
    ranking_rows = markup.ranking_rows

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        string_list_type = pa.list_(pa.string())
        rows_type = pa.list_(
            pa.struct([("cells", string_list_type), ("spans", string_list_type)])
        )
        for batch in batches:
            passthrough = batch.drop_columns("html")
            buffer = []
            buffer_bytes = 0
            for parsed_count, html in enumerate(batch["html"], start=1):
                buffer.append(pa.array([ranking_rows(html.as_py())], rows_type))
                buffer_bytes += buffer[-1].nbytes
                if buffer_bytes >= _BYTES_PER_PARSED_BATCH or parsed_count == len(
                    batch
                ):
                    chunk = passthrough.slice(parsed_count - len(buffer), len(buffer))
                    yield chunk.append_column("rows", pa.concat_arrays(buffer))
                    buffer, buffer_bytes = [], 0

    rows_field = StructField("rows", DataType.fromDDL(_ROWS_TYPE))
    return pages.mapInArrow(
        parse_batches, StructType([*pages.drop("html").schema, rows_field])
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``rows``: the ``cells`` and column ``spans`` of each ranking row."""
    return _parse_html_rows(repartition_across_cores(pages.filter("html IS NOT NULL")))


def explode_table_rows(
    pages: DataFrame, layout: RankingLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return one row per page and ranking row, with ``row_index``, ``cells`` and ``is_heading``."""
    return (
        parse_pages(pages.select("page_id", "html"))
        .selectExpr("page_id", "posexplode(rows) AS (row_index, row)")
        .selectExpr(
            "page_id",
            "bigint(row_index) AS row_index",
            "row.cells AS cells",
            f"array_position(row.spans, '{layout.heading_span:d}') > 0 AS is_heading",
        )
    )


def project_cells(cells: str, layout: RankingLayout) -> str:
    """Return a SQL expression that extracts ``name`` and ``score_text`` from a row's cells."""
    return (
        f"struct({cells}[{layout.name_cell:d}] AS name,"
        f" {cells}[{layout.score_cell:d}] AS score_text)"
    )


def _split_into_sections(parsed: DataFrame, layout: RankingLayout) -> DataFrame:
    heading_span = f"'{layout.heading_span:d}'"
    is_heading = f"array_contains(r.spans, {heading_span})"
    starts_sql = f"array_compact(transform(rows, (r, i) -> if({is_heading}, i, NULL)))"
    ends_sql = (
        "transform(starts, (start, i) -> coalesce(get(starts, i + 1), size(rows)))"
    )
    sections_sql = f"""
        zip_with(starts, {ends_sql}, (start, stop) -> struct(
            rows[start].cells[int(array_position(rows[start].spans, {heading_span})) - 1] AS title,
            bigint(start) AS start_row,
            bigint(stop) AS end_row,
            transform(
                filter(
                    slice(rows, start + 2, stop - start - 1),
                    r -> size(r.cells) >= {layout.entry_width:d}),
                r -> {project_cells("r.cells", layout)}) AS entries))
    """
    return (
        parsed.withColumn("starts", F.expr(starts_sql))
        .withColumn("sections", evaluate_once(F.expr(sections_sql)))
        .drop("rows", "starts")
    )


def _may_have_sections() -> Column:
    """Return a predicate that filters out failed fetches and error pages before Python parsing."""
    return F.col("html").rlike("(?i)colspan")


def parse_page_sections(
    pages: DataFrame, layout: RankingLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Replace ``html`` with ``sections``, each with its title, row bounds and entries.

    A section runs from one heading to the next and can span multiple tables.
    """
    return _split_into_sections(parse_pages(pages.filter(_may_have_sections())), layout)


def parse_snapshots(
    pages: DataFrame, layout: RankingLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Apply :func:`parse_page_sections` and keep the pages that have at least one entry."""
    return parse_page_sections(pages, layout).filter(_HAS_ENTRIES_SQL)


def get_latest_fetches(pages: DataFrame, *keys: str) -> DataFrame:
    """Return the latest page per key by ``fetched_at``, breaking ties by highest ``page_id``.

    Partial aggregation emits one row per key and task, so frequently fetched URLs cause no skew.
    """
    value_columns = [name for name in pages.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct("fetched_at", "page_id"))
    return pages.groupBy(*keys).agg(latest.alias("newest")).select(*keys, "newest.*")


def get_latest_snapshots(
    pages: DataFrame, layout: RankingLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return each URL's latest page that has entries, with its ``sections``.

    Parsing is expensive, so fetches are selected by their key columns, latest first. If a URL's
    latest page has no entries, older pages are parsed in exponentially larger batches.
    """
    candidates = pages.select("url", "page_id", "fetched_at", "html").filter(
        _may_have_sections()
    )
    pending = checkpoint(candidates.drop("html"))
    latest_first = Window.partitionBy("url").orderBy(
        F.desc("fetched_at"), F.desc("page_id")
    )
    snapshots, pages_per_url = [], 1
    while (remaining := pending.count()) or not snapshots:
        batch_ids = pending.withColumn("age", F.row_number().over(latest_first))
        batch_ids = batch_ids.filter(F.col("age") <= pages_per_url).select("page_id")
        batch = candidates.join(
            broadcast_if_small(batch_ids, remaining), "page_id", "left_semi"
        )
        parsed = _split_into_sections(
            _parse_html_rows(repartition_across_cores(batch)), layout
        )
        snapshots.append(
            checkpoint(get_latest_fetches(parsed.filter(_HAS_ENTRIES_SQL), "url"))
        )
        unresolved = pending.join(snapshots[-1].select("url"), "url", "left_anti")
        pending = checkpoint(unresolved.join(batch_ids, "page_id", "left_anti"))
        pages_per_url *= _FALLBACK_GROWTH
    return reduce(DataFrame.unionByName, snapshots)


def explode_sections(pages: DataFrame) -> DataFrame:
    """Return one row per page and section, including empty ones, numbered by ``section_index``."""
    page_columns = [name for name in pages.columns if name != "sections"]
    return pages.selectExpr(
        *page_columns, "posexplode(sections) AS (i, section)"
    ).selectExpr(*page_columns, "bigint(i) AS section_index", "section.*")


def select_section_entries(
    pages: DataFrame,
    mode: SelectionMode = "all",
    n: int = 5,
    section: int | None = None,
) -> DataFrame:
    """Return one row per entry, keeping all or the ``top`` or ``bottom`` ``n`` of each section.

    Entries are selected by their ``position`` on the page, never by score. Pass ``section`` to
    restrict the result to one section index.
    """
    conditions = {
        "all": "true",
        "top": f"position < {n:d}",
        "bottom": f"position >= section_size - ({n:d}L)",
    }
    if mode not in conditions:
        raise ValueError(f"mode must be one of {', '.join(conditions)}, got {mode!r}")
    sections = explode_sections(pages)
    if section is not None:
        sections = sections.filter(F.col("section_index") == section)
    return (
        sections.selectExpr(
            "* EXCEPT (entries, start_row, end_row)",
            "bigint(size(entries)) AS section_size",
            "posexplode(entries) AS (i, entry)",
        )
        .selectExpr("* EXCEPT (i, entry)", "bigint(i) AS position", "entry.*")
        .filter(conditions[mode])
        .withColumn("score", parse_number(F.col("score_text")))
    )


def section_lists(pages: DataFrame) -> DataFrame:
    """Return one row per page and section with its ``names`` and ``scores`` in page order."""
    return explode_sections(pages).select(
        "page_id",
        "section_index",
        F.col("entries.name").alias("names"),
        F.transform("entries.score_text", parse_number).alias("scores"),
    )
