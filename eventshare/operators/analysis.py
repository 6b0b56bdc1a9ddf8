"""End-to-end analysis of a study: similarity report, prevalence matrix and missing slices."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from eventshare.functions.dates import delivery_day
from eventshare.operators import prevalence
from eventshare.operators.periods import filter_by_delivery_date
from eventshare.operators.similarity import similarity_report
from eventshare.runtime import checkpoint
from eventshare.settings import Study
from eventshare.spans import group_consecutive_days

ANALYSIS_COLUMNS = ("dateadded", "actor1countrycode", "eventcode")


def _sort_slices_by_date(slices: DataFrame) -> DataFrame:
    """Sort in a single partition, as one row per slice is too little to justify a range shuffle.

    ``repartition`` sends only the final rows to one task. ``coalesce`` would also run the upstream
    join in that task, with sort buffers for every shuffle partition.
    """
    return slices.repartition(1).sortWithinPartitions("slice_start")


@dataclass(frozen=True)
class Analysis:
    """A study's slice means and the tables derived from them."""

    study: Study
    means: DataFrame

    def report(self) -> DataFrame:
        """Return the similarity of adjacent slices, and of the latest slice with each block's."""
        return similarity_report(self.means, self.study.calendar)

    def matrix(self) -> DataFrame:
        """Pivot the means to one row per slice and one column per country."""
        countries = self.study.countries
        if countries is None:
            countries = self._observed_countries()
        return _sort_slices_by_date(prevalence.prevalence_matrix(self.means, countries))

    def missing_slices(self) -> DataFrame:
        """Return the requested slices that have no events for any analysed country."""
        return _sort_slices_by_date(
            prevalence.missing_slices(self.means, self.study.calendar)
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return all three output tables, keyed by name.

        Without a country list the number of countries is unbounded, so the matrix is returned in
        long format, with one row per slice and country.
        """
        long_matrix = self.means.select("slice_start", "country", "mean_prevalence")
        return {
            "report": self.report(),
            "matrix": long_matrix if self.study.countries is None else self.matrix(),
            "missing_slices": self.missing_slices(),
        }

    def _observed_countries(self) -> list[str]:
        limit = int(self.means.sparkSession.conf.get("spark.sql.pivotMaxValues"))
        rows = self.means.select("country").distinct().take(limit + 1)
        if len(rows) > limit:
            raise ValueError(
                f"A matrix cannot have over {limit} columns; list the countries wanted"
            )
        return [row.country for row in rows]


def analyse(daily: DataFrame, study: Study) -> Analysis:
    """Checkpoint the slice means eagerly, so all output tables share one scan of the events."""
    return Analysis(study, checkpoint(prevalence.slice_means(daily, study.calendar)))


def delivered_days(feed: DataFrame, days: Sequence[date]) -> dict[date, int]:
    """Return the number of rows delivered on each of ``days``, omitting days with no rows."""
    return dict(
        filter_by_delivery_date(feed, group_consecutive_days(days))
        .groupBy(delivery_day())
        .count()
        .collect()
    )
