"""Tables that are updated incrementally, without rereading events from earlier batches."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from datetime import date
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventshare.functions.dates import delivery_day
from eventshare.operators.periods import filter_by_delivery_date
from eventshare.operators.prevalence import count_by_day, filter_groups, flag_events
from eventshare.sources.batch_tables import BatchTable
from eventshare.spans import group_consecutive_days, format_day_ranges

_COUNTS_KEY = ("file_day", "event_day", "country")
_COUNTS_SCHEMA = """
    file_day date, event_day date, country string, events bigint, meetings bigint, batch bigint
"""


def batches(
    df: DataFrame, timestamp_col: str, cutoffs: Sequence[date]
) -> Iterator[DataFrame]:
    """Split ``df`` into chronological batches, starting a new batch at each of ``cutoffs``."""
    for cutoff in sorted(cutoffs):
        is_before_cutoff = F.col(timestamp_col) < F.lit(cutoff).cast("timestamp_ntz")
        yield df.filter(is_before_cutoff)
        df = df.filter(~is_before_cutoff)
    yield df


class _DayCoverage(NamedTuple):
    """The earliest segment timestamp and the row count for one delivery day."""

    first_segment: str
    rows: int


def _collect_coverage(feed: DataFrame) -> dict[date, _DayCoverage]:
    coverage = feed.groupBy(delivery_day()).agg(
        F.min("segment_ts").cast("string"), F.count("*")
    )
    return {
        day: _DayCoverage(*stats)
        for day, *stats in coverage.collect()
        if day is not None
    }


def _get_latest_counts(counts: DataFrame) -> DataFrame:
    latest_row = F.max_by(F.struct("*"), "revision").alias("newest")
    return counts.groupBy(*_COUNTS_KEY).agg(latest_row).select("newest.*")


class DailyCounts:
    """Incremental counts per day and country that include each feed row exactly once.

    Each commit records the number of rows processed per delivery day. A day is recomputed if it
    has gained rows, because it was still open or received a late or duplicate segment. Events from
    other days are not reread.
    """

    def __init__(self, spark: SparkSession, root: str, codes: Sequence[str]) -> None:
        self._codes = codes
        self._table = BatchTable(spark, root, _COUNTS_SCHEMA, _get_latest_counts)

    def read(self) -> DataFrame:
        """Return the counts, with the ``first_batch`` and ``last_batch`` that contributed."""
        return (
            self._table.read()
            .groupBy("event_day", "country")
            .agg(
                F.expr("sum(events) AS events"),
                F.expr("sum(meetings) AS meetings"),
                F.expr("min(batch) AS first_batch"),
                F.expr("max(batch) AS last_batch"),
            )
        )

    def merge(
        self, feed: DataFrame, cutoffs: Sequence[date] = (), first_batch: int = 1
    ) -> None:
        """Upsert counts for new or changed days, committing once per range between ``cutoffs``.

        The feed may omit previously merged days entirely, but must not contain only part of one.
        """
        stored_coverage = self._table.notes().get("days", {}).items()
        merged = {
            date.fromisoformat(day): _DayCoverage(*stats)
            for day, stats in stored_coverage
        }
        changed = self._grown_days(feed, merged)
        for offset, days in groupby(
            sorted(changed), lambda d: bisect_right(sorted(cutoffs), d)
        ):
            batch = {day: changed[day] for day in days}
            rows = filter_groups(
                filter_by_delivery_date(feed, group_consecutive_days(batch)),
                countries=None,
            )
            file_day = delivery_day().alias("file_day")
            counts = count_by_day(flag_events(rows, self._codes), "country", file_day)
            merged |= batch
            self._table.apply(
                counts.withColumn("batch", F.lit(first_batch + offset)),
                days={str(day): stats for day, stats in merged.items()},
            )

    @staticmethod
    def _grown_days(
        feed: DataFrame, merged: dict[date, _DayCoverage]
    ) -> dict[date, _DayCoverage]:
        first = min(merged, default=date.min)
        last = max(merged, default=date.min)
        incoming = _collect_coverage(
            filter_by_delivery_date(feed, [(first, first), (last, date.max)])
        )
        # If both boundary days remain, the files' row counts suffice to check the days in between.
        has_boundary_days = incoming.keys() >= {first, last}
        expected_rows = sum(stats.rows for stats in (merged | incoming).values())
        if merged and not (has_boundary_days and feed.count() == expected_rows):
            incoming = _collect_coverage(feed)
        changed = {
            day: stats for day, stats in incoming.items() if stats != merged.get(day)
        }
        if incomplete_days := [
            day
            for day in changed.keys() & merged.keys()
            if changed[day].rows <= merged[day].rows
            or changed[day].first_segment > merged[day].first_segment
        ]:
            raise ValueError(
                f"The feed lacks rows already merged for {format_day_ranges(incomplete_days)}"
            )
        return changed


def to_event_versions(feed: DataFrame) -> DataFrame:
    """Convert feed rows to the schema of :func:`latest_events_table`."""
    return feed.selectExpr(
        "globaleventid",
        "segment_ts AS first_segment_ts",
        "segment_ts AS last_segment_ts",
        "* EXCEPT (globaleventid, segment_ts)",
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the values of the latest delivery regardless of arrival order.

    Each column is aggregated separately, so column pruning limits the shuffle to selected columns.
    """
    value_columns = versions.drop(
        "globaleventid", "first_segment_ts", "last_segment_ts"
    ).columns
    return versions.groupBy("globaleventid").agg(
        F.expr("min(first_segment_ts) AS first_segment_ts"),
        F.expr("max(last_segment_ts) AS last_segment_ts"),
        *(F.max_by(name, "last_segment_ts").alias(name) for name in value_columns),
    )


def latest_events_table(
    spark: SparkSession, root: str, schema: StructType
) -> BatchTable:
    """Return the table of latest event versions, which takes :func:`to_event_versions` batches."""
    return BatchTable(
        spark,
        root,
        schema,
        _get_latest_versions,
        key=["globaleventid"],
        rebalance=False,
    )
