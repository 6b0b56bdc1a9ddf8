"""Jobs that fit a model and return its estimates or predictions."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventshare.functions.dates import delivery_day
from eventshare.models import (
    bootstrap,
    classifier,
    clusters,
    forecast,
    imputation,
    shrinkage,
    source_effects,
)
from eventshare.operators.analysis import analyse
from eventshare.operators.breakdowns import count_by_host_and_day
from eventshare.operators.prevalence import (
    filter_groups,
    count_study_events,
    select_study_rows,
)
from eventshare.runtime import new_output_path, stage
from eventshare.settings import (
    DEFAULT_CALENDAR,
    EVERY_COUNTRY,
    MEETING_CODES,
    Calendar,
    Study,
)
from eventshare.sources.results import ResultStore
from eventshare.sources.tables import read_feed

logger = logging.getLogger(__name__)


def source_adjusted_prevalence(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    codes: Sequence[str] = MEETING_CODES,
    penalty: float = 20.0,
) -> DataFrame:
    """Adjust prevalence for changes in the mix of outlets that the feed covers."""
    daily_counts = count_by_host_and_day(read_feed(spark, data_dir), calendar, codes)
    return source_effects.adjusted_prevalence(daily_counts, calendar, penalty)


def bootstrap_change_interval(
    spark: SparkSession,
    data_dir: str,
    study: Study = EVERY_COUNTRY,
    redraws: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each country's year-on-year change in prevalence."""
    daily_counts = count_study_events(read_feed(spark, data_dir), study)
    return bootstrap.bootstrap_change_intervals(
        daily_counts, study.calendar, redraws, seed
    )


def meeting_classifier(
    spark: SparkSession,
    data_dir: str,
    codes: Sequence[str] = MEETING_CODES,
    train_before: date = date(2020, 3, 1),
    output: str | None = None,
) -> DataFrame:
    """Train a meeting classifier without event code features; score held-out and unlabelled events.

    Saves the model to ``output/model`` and publishes ``scores`` and the held-out ``log_loss``.
    """
    output = output or new_output_path(spark, "classifier")
    features = stage(
        classifier.extract_event_features(read_feed(spark, data_dir), codes)
    )
    is_training = F.isnotnull("is_meeting") & (delivery_day() < train_before)
    model = classifier.MeetingClassifier.fit(features.filter(is_training))
    model.save(spark, f"{output}/model")
    scores = model.score(features.filter(~is_training))
    published = ResultStore(spark, output).publish(
        {"scores": scores, "log_loss": classifier.log_loss(scores)}
    )
    logger.info("Held-out log loss: %s", published["log_loss"].first().log_loss)
    return published["scores"]


def prevalence_forecast(
    spark: SparkSession,
    data_dir: str,
    study: Study = EVERY_COUNTRY,
    horizon: int = 6,
    min_slices: int = 12,
) -> DataFrame:
    """Forecast each country's latest slices from earlier data, returning forecasts and actuals."""
    events = select_study_rows(read_feed(spark, data_dir), study)
    return forecast.forecast_slices(events, study.calendar, horizon, min_slices)


def country_clusters(
    spark: SparkSession, data_dir: str, count: int = 6, min_events: int = 30
) -> DataFrame:
    """Cluster countries by their code family distribution, to select comparable sets for analysis."""
    events = filter_groups(read_feed(spark, data_dir), countries=None)
    return clusters.cluster_countries(
        clusters.compute_family_distributions(events, min_events), count
    )


def smoothed_prevalence(
    spark: SparkSession, data_dir: str, study: Study = EVERY_COUNTRY
) -> DataFrame:
    """Shrink slice prevalence towards a prior to stabilise estimates for countries with sparse data."""
    daily_counts = count_study_events(read_feed(spark, data_dir), study)
    return shrinkage.smoothed_prevalence(daily_counts, study.calendar)


def fill_missing_cells(
    spark: SparkSession,
    data_dir: str,
    study: Study = EVERY_COUNTRY,
    peers: int = 8,
    reach: int = 2,
) -> DataFrame:
    """Impute and flag missing prevalence matrix cells using similar countries and nearby slices."""
    slice_means = analyse(
        count_study_events(read_feed(spark, data_dir), study), study
    ).means
    return imputation.impute_missing_cells(slice_means, study.calendar, peers, reach)
