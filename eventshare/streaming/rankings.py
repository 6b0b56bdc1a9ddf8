"""A streaming job that maintains the latest ranking for each site."""

from pyspark.sql import DataFrame, SparkSession

from eventshare.operators.sections import (
    get_latest_snapshots,
    get_latest_fetches,
    select_section_entries,
)
from eventshare.settings import DEFAULT_LAYOUT, RankingLayout
from eventshare.sources.batch_tables import BatchTable
from eventshare.streaming.base import StreamJob

_SCHEMA = """
    url string, page_id bigint, fetched_at timestamp_ntz,
    sections array<struct<
        title: string, start_row: bigint, end_row: bigint,
        entries: array<struct<name: string, score_text: string>>>>
"""


class LatestRankingsStream(StreamJob):
    """Stores the latest non-empty ranking per URL and returns the ``top`` entries of each section.

    Each ranking is stored as a full snapshot, so a newer page replaces it entirely. Failed fetches
    and older pages that arrive out of order do not affect the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        top: int = 5,
        layout: RankingLayout = DEFAULT_LAYOUT,
    ) -> None:
        super().__init__(spark, root)
        self._top, self._layout = top, layout
        self.table = BatchTable(
            spark, root, _SCHEMA, lambda pages: get_latest_fetches(pages, "url")
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.apply(get_latest_snapshots(batch_df, self._layout), batch_id)

    def read(self) -> DataFrame:
        return select_section_entries(self.table.read(), "top", self._top).select(
            "url", "section_index", "position", "page_id", "name", "score"
        )
