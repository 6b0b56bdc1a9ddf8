"""Jobs that run the analyses configured in the ``studies`` table.

Invalid studies are skipped without failing the run. Each job publishes them, with their validation
errors, to the ``invalid_studies`` table under ``output``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from eventshare.operators import studies
from eventshare.runtime import checkpoint
from eventshare.sources.results import ResultStore
from eventshare.sources.tables import read_feed, read_table

logger = logging.getLogger(__name__)


def _publish(
    studies_df: DataFrame, output: str | None, **tables: DataFrame
) -> dict[str, DataFrame]:
    tables["invalid_studies"] = studies.invalid_studies(studies_df)
    published_tables = ResultStore(studies_df.sparkSession, output).publish(tables)
    if invalid_count := published_tables["invalid_studies"].count():
        logger.warning(
            "Left out %d studies; invalid_studies gives the reasons", invalid_count
        )
    return published_tables


def study_calendars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each study and expand its settings into blocks, slices and days."""
    studies_df = read_table(spark, data_dir, "studies")
    _publish(studies_df, output)
    return studies.expand_study_calendars(studies_df)


def study_slice_prevalence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute slice means for all studies in a single pass over the feed."""
    studies_df = read_table(spark, data_dir, "studies")
    _publish(studies_df, output)
    return studies.compute_study_slice_means(
        read_feed(spark, data_dir), studies_df
    ).select(
        "study_id",
        "slice_start",
        "country",
        "observed_days",
        "events",
        "mean_prevalence",
    )


def study_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the similarity report for every study in a single pass over the feed.

    Also publishes ``reports`` and each study's ``missing_slices``.
    """
    studies_df = read_table(spark, data_dir, "studies")
    means = checkpoint(
        studies.compute_study_slice_means(read_feed(spark, data_dir), studies_df)
    )
    reports = studies.build_study_reports(means)
    missing_slices = studies.find_study_missing_slices(means, studies_df)
    return _publish(studies_df, output, reports=reports, missing_slices=missing_slices)[
        "reports"
    ]
