"""Case-insensitive matching of scraped names to feed country codes. Unicode is not normalised."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventshare.runtime import checkpoint


def _build_spelling_lookup(country_names: DataFrame) -> DataFrame:
    """Map each lower-cased ``spelling`` with a code to its ``country_code`` (null if ambiguous)."""
    unique_code_expr = (
        "if(min(country_code) = max(country_code), min(country_code), NULL)"
    )
    return (
        country_names.filter("country_code IS NOT NULL")
        .groupBy(F.lower("country_name").alias("spelling"))
        .agg(F.expr(f"{unique_code_expr} AS country_code"))
    )


def resolve_names(entries: DataFrame, country_names: DataFrame) -> DataFrame:
    """Add each ``name``'s ``country_code`` and ``match_status`` (matched, ambiguous or unknown)."""
    status_expr = """
        CASE
            WHEN spelling IS NULL THEN 'unknown'
            WHEN country_code IS NULL THEN 'ambiguous'
            ELSE 'matched'
        END
    """
    return (
        entries.join(
            _build_spelling_lookup(country_names),
            F.expr("lower(name) = spelling"),
            "left",
        )
        .withColumn("match_status", F.expr(status_expr))
        .drop("spelling")
    )


def find_closest_spellings(
    names: DataFrame, spellings: DataFrame, max_edits: int
) -> DataFrame:
    """Fuzzy-match each ``name`` to the closest ``spelling`` within ``max_edits``.

    Returns the match as ``suggestion`` and its Levenshtein distance as ``edits``, omitting names
    with no match.

    If a spelling is split into ``max_edits + 1`` segments, at least one is unchanged by the edits
    and shifted by at most ``max_edits`` positions (Li et al., "Pass-Join", 2011). An equi-join on
    the segments therefore finds every match without a cross join.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    segment_ids = f"explode(sequence(0, {max_edits:d})) AS piece"
    offsets = f"explode(sequence({-max_edits:d}, {max_edits:d}))"
    segment_start = f"int(piece * size DIV {max_edits + 1:d})"
    segment_length = f"int((piece + 1) * size DIV {max_edits + 1:d}) - {segment_start}"
    index = spellings.selectExpr(
        "spelling", "length(spelling) AS size", segment_ids
    ).withColumn(
        "text", F.expr(f"substr(spelling, {segment_start} + 1, {segment_length})")
    )
    probes = (
        names.selectExpr("name", f"{offsets} AS growth")
        .selectExpr("*", f"{offsets} AS shift")
        # Edits before the segment explain its shift; edits after it, the remaining length change.
        .filter(f"abs(shift) + abs(growth - shift) <= {max_edits:d}")
        .selectExpr("name", "shift", "length(name) - growth AS size", segment_ids)
        .filter(f"size >= 0 AND {segment_start} + shift >= 0")
        .withColumn(
            "text",
            F.expr(f"substr(name, {segment_start} + shift + 1, {segment_length})"),
        )
    )
    return (
        probes.join(index, ["size", "piece", "text"])
        .withColumn("edits", F.expr("bigint(levenshtein(name, spelling))"))
        .filter(F.col("edits") <= max_edits)
        .groupBy("name")
        .agg(F.expr("min(struct(edits, spelling)) AS best"))
        .selectExpr("name", "best.spelling AS suggestion", "best.edits AS edits")
    )


def suggest_matches(
    entries: DataFrame, country_names: DataFrame, max_edits: int
) -> DataFrame:
    """Return each unmatched lower-cased name with its ``entries`` count and closest spelling."""
    spellings = _build_spelling_lookup(country_names)
    unmatched = checkpoint(
        entries.groupBy(F.lower("name").alias("name"))
        .agg(F.expr("count(*) AS entries"))
        .join(spellings, F.expr("name = spelling"), "left_anti")
    )
    return unmatched.join(
        find_closest_spellings(unmatched, spellings, max_edits), "name", "left"
    )
