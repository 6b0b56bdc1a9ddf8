"""Event date resolution by plurality vote across a row's dates, instead of relying on one field."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventshare.functions.dates import article_day, delivery_day, event_day, parse_day


def resolve_event_day(feed: DataFrame) -> DataFrame:
    """Add each row's most frequent candidate date as ``event_day`` and its count as ``votes``.

    Candidates come from ``dateadded``, the article URL, the delivery date and ``sqldate``, with
    ties broken in that order. Unparseable dates are ignored. Rows are resolved independently, so
    no shuffle is needed.
    """
    dates = {
        "added": event_day("dateadded"),
        "article": article_day("sourceurl"),
        "delivered": delivery_day(),
        "reported": parse_day("sqldate"),
    }
    candidates = feed.drop("event_day", "votes").select(
        F.struct("*").alias("row"), *(day.alias(name) for name, day in dates.items())
    )
    counts = {
        name: " + ".join(f"if({name} = {d}, 1L, 0L)" for d in dates) for name in dates
    }
    mode_day = F.coalesce(
        *(F.expr(f"if({n} = votes, {name}, NULL)") for name, n in counts.items())
    )
    with_votes = candidates.withColumn(
        "votes", F.greatest(*map(F.expr, counts.values()))
    )
    return with_votes.select("row.*", mode_day.alias("event_day"), "votes")


def filter_redated_rows(resolved_events: DataFrame) -> DataFrame:
    """Return :func:`resolve_event_day` rows whose ``dateadded`` is unparseable or overridden."""
    return resolved_events.select(
        "globaleventid",
        "segment_ts",
        event_day("dateadded").alias("added_day"),
        article_day("sourceurl").alias("article_day"),
        "event_day",
        "votes",
    ).filter("added_day IS DISTINCT FROM event_day")
