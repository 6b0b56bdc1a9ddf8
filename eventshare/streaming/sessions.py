"""A streaming job that sessionizes meetings by country pair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventshare.operators.year_on_year import with_country_pair
from eventshare.settings import MEETING_CODES
from eventshare.sources.batch_tables import BatchTable
from eventshare.streaming.base import StreamJob

_PAIR = ("country_a", "country_b")
_SCHEMA = """
    country_a string, country_b string,
    first_ts timestamp_ntz, last_ts timestamp_ntz, meetings bigint
"""


class MeetingSessionsStream(StreamJob):
    """Builds sessions per country pair, starting a new one after a gap longer than ``gap_hours``.

    Spark's session windows require a watermark, which would drop late rows, and they shuffle all of
    a pair's rows to one task. This job instead pre-aggregates into tumbling windows as long as the
    gap, so all rows in a window belong to one session. Each micro-batch writes only its own partial
    sessions, which are merged on read and during compaction, so a late row can still extend a
    session or merge two.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        codes: Sequence[str] = MEETING_CODES,
        gap_hours: int = 24,
    ) -> None:
        super().__init__(spark, root)
        self._codes, self._gap_hours = codes, gap_hours
        self.table = BatchTable(spark, root, _SCHEMA, self._join_up)

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        meetings = stream_df.filter(F.col("eventcode").isin(*self._codes))
        return with_country_pair(meetings).select(*_PAIR, "segment_ts")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        partial_sessions = batch_df.groupBy(
            *_PAIR, F.window("segment_ts", f"{self._gap_hours:d} hours")
        ).agg(
            F.expr("min(segment_ts) AS first_ts"),
            F.expr("max(segment_ts) AS last_ts"),
            F.expr("count(*) AS meetings"),
        )
        self.table.apply(partial_sessions, batch_id)

    def _join_up(self, partial_sessions: DataFrame) -> DataFrame:
        pair_window = Window.partitionBy(*_PAIR).orderBy("first_ts")
        prev_max_ts = F.max("last_ts").over(
            pair_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = F.expr(
            f"first_ts > reached + INTERVAL {self._gap_hours:d} HOURS"
        )
        return (
            partial_sessions.withColumn("reached", prev_max_ts)
            .withColumn("session", F.count_if(is_new_session).over(pair_window))
            .groupBy(*_PAIR, "session")
            .agg(
                F.expr("min(first_ts) AS first_ts"),
                F.expr("max(last_ts) AS last_ts"),
                F.expr("sum(meetings) AS meetings"),
            )
            .drop("session")
        )

    def read(self) -> DataFrame:
        return self.table.read()
