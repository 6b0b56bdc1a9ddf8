"""Build the similarity report from slice means.

Pairs are selected from the sorted list of an analysis's observed slices, whose size is bounded by
the calendar, and the vectors are then joined to the pairs. ``by`` lists the grouping columns that
identify each analysis.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventshare.functions.vectors import cosine_similarity
from eventshare.operators.periods import with_calendar
from eventshare.settings import Calendar

_OBSERVED_COUNTRIES = """
    sort_array(array_distinct(flatten(collect_set(sort_array(map_keys(cells))))))
"""

# Select the date in `starts` nearest to the target date. Ties resolve to the later date.
_NEAREST_SLICE = """
    array_min(transform(
        starts, start -> struct(abs(datediff(start, {target})), -unix_date(start), start))).start
"""
_CONSECUTIVE_PAIRS = """
    transform(slice(starts, 2, size(starts)), (later, i) -> struct(
        'consecutive' AS kind, starts[i] AS from_slice, later AS to_slice))
"""
_BLOCK_PAIRS = f"""
    transform(sequence(0, block_count - 1), block -> struct(
        'block' AS kind,
        {_NEAREST_SLICE.format(target="anchor_day")} AS from_slice,
        {_NEAREST_SLICE.format(target="date_sub(anchor_day, block * block_every_days)")} AS to_slice))
"""


def _collect_country_map(
    means: DataFrame, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per slice with ``cells``, a map from country to ``value``."""
    country_map = F.expr(
        f"map_from_entries(collect_list(struct(country, {value}))) AS cells"
    )
    return means.groupBy(*by, "slice_start").agg(country_map)


def build_slice_vectors(
    means: DataFrame, values: Sequence[str] = ("mean_prevalence",)
) -> DataFrame:
    """Aggregate to one row per slice, collecting each column in ``values`` into an array.

    All arrays are aligned with ``countries``, the sorted list of countries across all slices, and
    contain null where a country is missing from the slice.
    """
    slices = _collect_country_map(means, f"struct({', '.join(values)})")
    countries = slices.agg(F.expr(_OBSERVED_COUNTRIES)).scalar()
    return slices.withColumn("countries", countries).selectExpr(
        "slice_start",
        "countries",
        *(
            f"transform(countries, c -> cells[c].{value}) AS {value}"
            for value in values
        ),
    )


def build_comparison_pairs(
    means: DataFrame, calendar: Calendar | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return the pairs to compare, numbered by ``pair_index``, with the observed ``countries``.

    The ``consecutive`` pairs come first, in chronological order, skipping missing slices and the
    gaps between blocks. They are followed by one ``block`` pair per block, which matches the slice
    nearest the calendar's anchor with the slice nearest that block's anchor.
    """
    timelines = (
        _collect_country_map(means, "mean_prevalence", by)
        .groupBy(*by)
        .agg(
            F.expr("sort_array(collect_list(slice_start)) AS starts"),
            F.expr(f"{_OBSERVED_COUNTRIES} AS countries"),
        )
        .filter("size(starts) > 0")
    )
    pairs_sql = f"posexplode(concat({_CONSECUTIVE_PAIRS}, {_BLOCK_PAIRS})) AS (i, pair)"
    return (
        with_calendar(timelines, calendar)
        .selectExpr(*by, "countries", pairs_sql)
        .selectExpr(*by, "bigint(i) AS pair_index", "pair.*", "countries")
    )


def build_pair_vectors(
    means: DataFrame, calendar: Calendar | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return comparison pairs with ``from_vector`` and ``to_vector`` aligned with ``countries``."""
    pairs = build_comparison_pairs(means, calendar, by)
    slices = _collect_country_map(means, "mean_prevalence", by)
    return (
        pairs.join(slices.toDF(*by, "from_slice", "from_cells"), [*by, "from_slice"])
        .join(slices.toDF(*by, "to_slice", "to_cells"), [*by, "to_slice"])
        .selectExpr(
            *pairs.columns,
            "transform(countries, c -> from_cells[c]) AS from_vector",
            "transform(countries, c -> to_cells[c]) AS to_vector",
        )
    )


def similarity_report(
    means: DataFrame, calendar: Calendar | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each pair's cosine similarity, or null if a vector is zero or lacks a country."""
    return (
        build_pair_vectors(means, calendar, by)
        .withColumn("similarity", cosine_similarity("from_vector", "to_vector"))
        .drop("countries", "from_vector", "to_vector")
    )


def with_nearest_slice(
    targets: DataFrame, slices: DataFrame, day: str = "target_day"
) -> DataFrame:
    """Add the ``slice_start`` nearest to ``day`` in either direction, or ``day`` if there is none.

    A scalar subquery collects the slice starts into one array, so target rows are neither shuffled
    nor duplicated.
    """
    return (
        targets.withColumn("starts", slices.agg(F.collect_set("slice_start")).scalar())
        .withColumn(
            "slice_start",
            F.expr(f"coalesce({_NEAREST_SLICE.format(target=day)}, {day})"),
        )
        .drop("starts")
    )
