"""A streaming job that ingests daily files from the download folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventshare.operators.analysis import ANALYSIS_COLUMNS
from eventshare.operators.prevalence import (
    count_events,
    filter_groups,
    flag_events,
    pool,
    with_event_day,
)
from eventshare.runtime import checkpoint
from eventshare.settings import ANALYSED_COUNTRIES, MEETING_CODES
from eventshare.sources.batch_tables import BatchTable
from eventshare.sources.day_files import DayFiles, skipped_lines
from eventshare.streaming.base import StreamJob

_COUNTS_SCHEMA = (
    "event_day date, country string, file_day date, events bigint, meetings bigint"
)
_SKIPPED_SCHEMA = "file_day date, problem string, line_text string, copies bigint"


def _sum_counts(counts: DataFrame) -> DataFrame:
    return pool(counts, "event_day", "country", "file_day")


class DayFilesStream(StreamJob):
    """Aggregates ``downloads.stream_lines()`` into daily counts and quarantines malformed lines.

    Counts are stored per file, so a large file split across micro-batches still counts as one file.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        downloads: DayFiles,
        codes: Sequence[str] = MEETING_CODES,
        countries: Sequence[str] | None = ANALYSED_COUNTRIES,
    ) -> None:
        super().__init__(spark, root)
        self._downloads = downloads
        self._codes = codes
        self._countries = countries
        self.counts = BatchTable(spark, f"{root}/counts", _COUNTS_SCHEMA, _sum_counts)
        self.skipped = BatchTable(spark, f"{root}/skipped_lines", _SKIPPED_SCHEMA)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Derive both tables from one aggregation so each line is read and parsed only once.
        parsed_df = self._downloads.parse(batch_df, ANALYSIS_COLUMNS).select(
            "*", "values.*"
        )
        date_prefix = F.substring("dateadded", 1, 8).alias("dateadded")
        counts = checkpoint(
            count_events(
                flag_events(parsed_df, self._codes),
                "file_day",
                "damage",
                date_prefix,
                "actor1countrycode",
            )
        )
        self.skipped.apply(skipped_lines(counts, copies="events"), batch_id)
        self.counts.apply(
            with_event_day(filter_groups(counts, self._countries)), batch_id
        )

    def read(self) -> DataFrame:
        return (
            self.counts.read()
            .groupBy("event_day", "country")
            .agg(
                F.expr("sum(events) AS events"),
                F.expr("sum(meetings) AS meetings"),
                F.expr("count(*) AS files"),
            )
        )
