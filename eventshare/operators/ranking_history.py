"""An SCD Type 2 history table of each listed name's tier and score per site."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventshare.operators.sections import get_latest_fetches, parse_snapshots
from eventshare.operators.timeline import merge_adjacent_periods, with_next_time
from eventshare.runtime import checkpoint, stage
from eventshare.settings import DEFAULT_LAYOUT, RankingLayout
from eventshare.sources.batch_tables import BatchTable

_LISTINGS_SCHEMA = """
    url string, page_id bigint, fetched_at timestamp_ntz, fetch_day date,
    listing array<struct<name: string, classification: string, score_text: string>>
"""
_HISTORY_SCHEMA = """
    url string, name string, valid_from timestamp_ntz, valid_to timestamp_ntz,
    classification string, score_text string
"""

_ENTRIES_BY_NAME_SQL = """
    sort_array(flatten(transform(sections, (section, i) -> transform(
        section.entries,
        (entry, j) -> named_struct(
            'name', entry.name, 'section', i, 'position', j,
            'classification', section.title, 'score_text', entry.score_text)))))
"""
_FIRST_ENTRY_PER_NAME_SQL = """
    transform(
        filter(entries, (entry, i) -> entry.name IS DISTINCT FROM get(entries, i - 1).name),
        entry -> named_struct(
            'name', entry.name,
            'classification', entry.classification,
            'score_text', entry.score_text))
"""


def _merge_replays(replays: DataFrame) -> DataFrame:
    """Truncate each replay of a URL where a later revision starts, then merge adjacent periods."""
    later_revisions = Window.partitionBy("url").orderBy(F.desc("revision"))
    later_revisions = later_revisions.rowsBetween(Window.unboundedPreceding, -1)
    cutoffs = (
        replays.groupBy("url", "revision")
        .agg(F.expr("min(valid_from) AS since"))
        .select("url", "revision", F.min("since").over(later_revisions).alias("until"))
        .filter("until IS NOT NULL")
    )
    periods = (
        replays.join(cutoffs, ["url", "revision"], "left")
        .filter("until IS NULL OR valid_from < until")
        .withColumn("valid_to", F.least("valid_to", "until"))
    )
    return merge_adjacent_periods(
        periods, ["url", "name"], ["classification", "score_text"]
    )


class RankingHistory:
    """A history table with one row per URL, name and period of unchanged tier and score.

    Each snapshot's parsed listing is stored alongside the history. A merge replays a URL's listings
    from its earliest incoming fetch and appends only those periods. Merges are therefore
    idempotent, accept out-of-order pages and do not rewrite earlier periods.
    """

    def __init__(
        self, spark: SparkSession, root: str, layout: RankingLayout = DEFAULT_LAYOUT
    ) -> None:
        self._layout = layout
        self._listings = BatchTable(
            spark, f"{root}/listings", _LISTINGS_SCHEMA, order=["fetch_day"]
        )
        self._history = BatchTable(
            spark, f"{root}/history", _HISTORY_SCHEMA, _merge_replays
        )

    def read(self) -> DataFrame:
        """Return the history. ``valid_to`` is null for current versions."""
        return self._history.read()

    def merge(self, pages: DataFrame) -> None:
        """Merge fetched pages into the history. If interrupted, retry with the same pages."""
        incoming = checkpoint(
            parse_snapshots(pages, self._layout)
            .withColumn("entries", F.expr(_ENTRIES_BY_NAME_SQL))
            .selectExpr(
                "url",
                "page_id",
                "fetched_at",
                "date(fetched_at) AS fetch_day",
                f"{_FIRST_ENTRY_PER_NAME_SQL} AS listing",
            )
        )
        replay_starts = checkpoint(
            incoming.groupBy("url").agg(F.expr("min(fetched_at) AS since"))
        )
        (first_day,) = replay_starts.selectExpr("date(min(since))").first()
        if first_day is None:
            return
        in_replay_range = F.col("fetch_day") >= first_day
        existing = self._listings.read().filter(in_replay_range)
        self._listings.apply(incoming.join(existing, "page_id", "left_anti"))

        replay = (
            self._listings.read().filter(in_replay_range).join(replay_starts, "url")
        )
        deduplicated = get_latest_fetches(
            replay.filter("fetched_at >= since"), "url", "fetched_at"
        )
        periods = with_next_time(
            deduplicated, ["url"], "fetched_at", "valid_to"
        ).selectExpr("url", "fetched_at AS valid_from", "valid_to", "inline(listing)")
        self._history.apply(stage(periods))
