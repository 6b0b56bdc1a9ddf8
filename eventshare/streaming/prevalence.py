"""Streaming jobs that maintain prevalence counts and reports.

Their state is one small row per period and country, regardless of event volume.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventshare.operators.analysis import analyse
from eventshare.operators.prevalence import (
    count_events,
    filter_groups,
    flag_events,
    count_study_events,
    with_event_day,
    with_prevalence,
)
from eventshare.runtime import checkpoint, create_local_dataframe
from eventshare.settings import ANALYSED_COUNTRIES, DEFAULT_STUDY, MEETING_CODES, Study
from eventshare.sources.batch_tables import BatchTable
from eventshare.sources.results import ResultStore
from eventshare.streaming.base import StreamJob

_COUNTS_SCHEMA = "country string, events bigint, meetings bigint"


def _make_upsert(*key_columns: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    def get_latest_records(df: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct("*"), "revision").alias("latest")
        return df.groupBy(*key_columns).agg(latest).select("latest.*")

    return get_latest_records


class _CountsStream(StreamJob):
    """Keeps running counts in Spark's state store and upserts changed totals into a table."""

    output_mode = "update"
    table: BatchTable

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch exactly once, even if already committed, so the state store advances.
        self.table.apply(checkpoint(batch_df), batch_id)

    def read(self) -> DataFrame:
        return with_prevalence(self.table.read())


class DailyPrevalenceStream(_CountsStream):
    """Counts events per day and country, updating earlier days when late data arrives."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        codes: Sequence[str] = MEETING_CODES,
        countries: Sequence[str] | None = None,
    ) -> None:
        super().__init__(spark, root)
        self._codes, self._countries = codes, countries
        schema = f"event_day date, {_COUNTS_SCHEMA}, late_events bigint"
        self.table = BatchTable(
            spark, root, schema, _make_upsert("event_day", "country")
        )

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        events = with_event_day(
            flag_events(filter_groups(stream_df, self._countries), self._codes)
        )
        return events.groupBy("event_day", "country").agg(
            F.expr("count(*) AS events"),
            F.expr("count_if(is_meeting) AS meetings"),
            F.expr("count_if(date(segment_ts) > event_day) AS late_events"),
        )


class SlidingPrevalenceStream(_CountsStream):
    """Counts events per country over sliding windows of delivery time."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        codes: Sequence[str] = MEETING_CODES,
        countries: Sequence[str] | None = ANALYSED_COUNTRIES,
        length: str = "24 hours",
        slide: str = "6 hours",
    ) -> None:
        super().__init__(spark, root)
        self._codes, self._countries = codes, countries
        self._window = F.window("segment_ts", length, slide)
        schema = f"window_start timestamp_ntz, {_COUNTS_SCHEMA}"
        self.table = BatchTable(
            spark, root, schema, _make_upsert("window_start", "country")
        )

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        events = flag_events(filter_groups(stream_df, self._countries), self._codes)
        counts = count_events(events, self._window, "country")
        return counts.selectExpr("window.start AS window_start", "* EXCEPT (window)")


class SimilarityReportStream(StreamJob):
    """Recomputes and publishes the report, matrix and missing slices after each micro-batch."""

    output_mode = "complete"

    def __init__(
        self, spark: SparkSession, root: str, study: Study = DEFAULT_STUDY
    ) -> None:
        super().__init__(spark, root)
        self._study = study
        self.results = ResultStore(spark, root)

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        return count_study_events(stream_df, self._study)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.results.publish(analyse(batch_df, self._study).tables())

    def read(self) -> DataFrame:
        if self.results.exists():
            return self.results.read("report")
        empty_counts = create_local_dataframe(
            self.spark, [], f"event_day date, {_COUNTS_SCHEMA}"
        )
        return analyse(empty_counts, self._study).report()
