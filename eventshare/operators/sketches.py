"""Approximate aggregations using fixed-size mergeable sketches and sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventshare.functions.dates import event_time
from eventshare.functions.evaluation import evaluate_once
from eventshare.functions.urls import article
from eventshare.operators.periods import assign_blocks
from eventshare.operators.prevalence import with_event_day
from eventshare.settings import Calendar

# A theta sketch retains 2 ** 13 hashes: exact up to that cardinality, about 1.1% error above it.
_ARTICLE_SKETCH_LG_K = 13

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000

# Counters per task and block. The count error is below 3.5 * total rows / _MAX_TRACKED_ACTORS.
_MAX_TRACKED_ACTORS = 20_000

# Duplicates of a row get individual Bernoulli draws up to this limit. The remainder is sampled as
# one binomial count, using a normal approximation.
_MAX_BERNOULLI_DRAWS = 100_000


def article_sketches(df: DataFrame) -> DataFrame:
    """Build a mergeable theta ``sketch`` of the distinct articles for each day and country."""
    sketches = (
        df.filter(article(F.col("sourceurl")).isNotNull())
        .groupBy(F.substring("dateadded", 1, 8).alias("day_text"), "country")
        .agg(
            F.theta_sketch_agg(F.xxhash64("sourceurl"), _ARTICLE_SKETCH_LG_K).alias(
                "sketch"
            )
        )
    )
    return with_event_day(sketches, "day_text").select("event_day", "country", "sketch")


def estimate_distinct_articles(sketches: DataFrame, calendar: Calendar) -> DataFrame:
    """Merge daily sketches to estimate each country's distinct ``articles`` per slice and block."""
    periods = "stack(2, 'slice', slice_start, 'block', block_start) AS (period_kind, period_start)"
    merged_sketch = F.theta_union_agg("sketch", _ARTICLE_SKETCH_LG_K)
    return (
        assign_blocks(sketches, calendar)
        .selectExpr("country", "sketch", periods)
        .groupBy("country", "period_kind", "period_start")
        .agg(F.theta_sketch_estimate(merged_sketch).alias("articles"))
    )


def estimate_delay_quantiles(feed: DataFrame) -> DataFrame:
    """Count late-arriving rows and estimate their delay quantiles (minutes) per delivery month."""
    quantiles = (
        f"percentile_approx(minutes, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        feed.withColumn("added_at", evaluate_once(event_time("dateadded")))
        .filter("added_at < segment_ts")
        .selectExpr(
            "trunc(date(segment_ts), 'month') AS month_start",
            "double(CAST(segment_ts - added_at AS DECIMAL(20, 6))) / 60 AS minutes",
        )
        .groupBy("month_start")
        .agg(F.expr("count(*) AS late_rows"), F.expr(f"{quantiles} AS q"))
        .selectExpr(
            "month_start", "late_rows", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def find_frequent_actors(
    meetings: DataFrame, calendar: Calendar, min_share: float
) -> DataFrame:
    """Find ``actor1name`` values with an estimated row share of at least ``min_share`` per block.

    Each task keeps a frequent-items sketch, so the long tail of rare names is never shuffled.
    """
    min_supported_share = 10 / _MAX_TRACKED_ACTORS
    if not min_supported_share <= min_share <= 1:
        raise ValueError(f"min_share must lie between {min_supported_share} and 1")
    top_k_sql = f"approx_top_k(actor1name, {int(2 / min_share)}, {_MAX_TRACKED_ACTORS})"
    return (
        assign_blocks(with_event_day(meetings.filter("actor1name != ''")), calendar)
        .groupBy("block_index")
        .agg(F.expr("count(*) AS block_meetings"), F.expr(f"{top_k_sql} AS top"))
        .selectExpr("block_index", "inline(top) AS (actor, meetings)", "block_meetings")
        .filter(F.col("meetings") >= F.col("block_meetings") * min_share)
    )


def _sampled_copy_count(key_sql: str, fraction: float, seed: int) -> Column:
    """Return how many of a row's ``copies`` are sampled, based on hashes of its key columns.

    Unlike ``rand``, this is deterministic regardless of file layout, partitioning or task retries.
    """

    def draw_uniform(draw_id: str) -> str:
        return f"(pmod(xxhash64({seed:d}, {key_sql}, {draw_id}), {2**32}) + 0.5D) / {2**32}"

    draw_ids = f"sequence(1L, least(copies, {_MAX_BERNOULLI_DRAWS}))"
    bernoulli_count = (
        f"size(filter({draw_ids}, copy -> {draw_uniform('copy')} < {fraction}D))"
    )
    excess = f"(copies - {_MAX_BERNOULLI_DRAWS})"
    normal = (
        f"sqrt(-2 * ln({draw_uniform('0L')})) * cos(2 * pi() * {draw_uniform('-1L')})"
    )
    binomial = f"{excess} * {fraction}D + {normal} * sqrt({excess} * {fraction * (1 - fraction)}D)"
    binomial_count = f"greatest(0, least({excess}, bigint(round({binomial}))))"
    return F.expr(f"{bernoulli_count} + if({excess} > 0, {binomial_count}, 0)")


def compute_sampled_prevalence(
    df: DataFrame, calendar: Calendar, fraction: float, seed: int
) -> DataFrame:
    """Compute counts and prevalence from a deterministic sample, per observed country and block."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie between 0 and 1")
    day_text = F.substring("dateadded", 1, 8).alias("day_text")
    n_sampled = _sampled_copy_count(
        "globaleventid, segment_ts, day_text, country", fraction, seed
    )
    daily = (
        df.groupBy("globaleventid", "segment_ts", day_text, "country", "is_meeting")
        .agg(F.expr("count(*) AS copies"))
        .groupBy("day_text", "country", "is_meeting")
        .agg(F.sum(n_sampled).alias("drawn"))
    )
    return (
        assign_blocks(with_event_day(daily, "day_text"), calendar)
        .groupBy("country", "block_index")
        .agg(
            F.expr("sum(drawn) AS sampled_events"),
            F.expr("sum(if(is_meeting, drawn, 0)) AS sampled_meetings"),
        )
        .withColumn("prevalence", F.try_divide("sampled_meetings", "sampled_events"))
    )
