"""Detect credentials in text, using ownership counts to separate live ones from common examples.

Only built-in SQL functions are used. The scan emits offsets and hashes rather than values, so no
intermediate table or shuffle contains a plaintext credential.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventshare.functions.evaluation import evaluate_once
from eventshare.llm.documents import (
    DOCUMENT_KEY,
    join_on_document,
    select_texts,
    select_row_structs,
)
from eventshare.llm.scratch import ScratchDirectory, materialise_table
from eventshare.runtime import broadcast_if_small, repartition_across_cores


@dataclass(frozen=True)
class CredentialDetector:
    """A regex whose ``value_group`` captures a credential of at least ``min_length`` characters.

    Matches of a ``speculative`` pattern are reported only if they are classified as live.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1
    speculative: bool = False


# In priority order: assignments to sensitive names, cloud access key ids, long hexadecimal strings,
# documented service token prefixes, passwords in URLs, and random-looking mixed-case strings.
DETECTORS = (
    CredentialDetector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=8,
    ),
    CredentialDetector("access", "AKIA[A-Z0-9]{12,}"),
    CredentialDetector("hex", "[0-9a-f]{32,}"),
    CredentialDetector(
        "vendor",
        r"(?:gh[pousr]_|xox[abprs]-|[sr]k_live_|AIza)[\w-]{20,}",
        speculative=True,
    ),
    CredentialDetector(
        "url",
        r"://[^\s:/@]++:([^\s/@]++)@",
        value_group=1,
        min_length=8,
        speculative=True,
    ),
    CredentialDetector("opaque", r"[\w+-]{24,}", speculative=True),
)

# Placeholder words used in documentation instead of real values.
_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx"
)
_MIN_DISTINCT_CHARACTERS = 5


@dataclass(frozen=True)
class OwnershipConfig:
    """Ownership columns and the distinct-count thresholds for classifying a value as an example."""

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5


def _has_enough_distinct_chars(value: Column) -> Column:
    """Check whether a value has at least ``_MIN_DISTINCT_CHARACTERS`` distinct characters."""
    steps = F.sequence(F.lit(1), F.lit(_MIN_DISTINCT_CHARACTERS - 1))
    remaining = F.aggregate(
        steps, value, lambda acc, _: F.replace(acc, F.left(acc, F.lit(1)))
    )
    return remaining != ""


def _extract_matches(detector: CredentialDetector, priority: int) -> Column:
    """Extract all matches in ``text``, with end offsets relative to the previous match's end."""

    def build_match_struct(match: Column, gap: Column) -> Column:
        value = F.regexp_extract(match, detector.pattern, detector.value_group)
        is_candidate = F.length(value) >= detector.min_length
        if detector.speculative:
            is_candidate &= (
                value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike(".[A-Z]")
            )
        return F.struct(
            F.lit(priority).alias("priority"),
            F.length(F.concat(gap, match)).alias("advance"),
            F.octet_length(F.concat(gap, match)).alias("byte_advance"),
            F.length(match).alias("length"),
            F.octet_length(match).alias("byte_length"),
            F.when(is_candidate, F.sha2(value, 256)).alias("value_hash"),
            (
                _has_enough_distinct_chars(value) & ~value.rlike(_PLACEHOLDER_PATTERN)
            ).alias("looks_real"),
        )

    def annotate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split("text", detector.pattern), 1, F.size(matches))
        return F.zip_with(matches, gaps, build_match_struct)

    # Texts with no matches are scanned only once.
    matches = F.array(F.regexp_extract_all("text", F.lit(detector.pattern), 0))
    return F.flatten(
        F.transform(F.filter(matches, lambda arr: F.size(arr) > 0), annotate_matches)
    )


def _locate_matches(matches: DataFrame) -> DataFrame:
    window = Window.partitionBy(*DOCUMENT_KEY, "priority").orderBy("number")
    end = F.sum("advance").over(window)
    byte_end = F.sum("byte_advance").over(window)
    offset_cols = {
        "start": end - F.col("length"),
        "end": end,
        "byte_start": byte_end - F.col("byte_length"),
        "byte_end": byte_end,
    }
    unique_matches = matches.drop("owner", "repository").distinct()
    return unique_matches.withColumns(offset_cols).filter("value_hash IS NOT NULL")


def find_credentials(
    documents: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    detectors: Sequence[CredentialDetector] = DETECTORS,
) -> DataFrame:
    """Return a row per document and credential with ``kind``, span, ``value_hash`` and ``verdict``.

    Matches of one kind are leftmost and non-overlapping. ``start`` and ``end`` are code point
    offsets and ``priority`` is the detector's index. A value is an ``example`` if it occurs under
    enough distinct owners and repositories across the corpus, a ``placeholder`` if it has too few
    distinct characters or contains a word like "changeme", and ``live`` otherwise.

    Null and empty texts produce no findings. Duplicate rows are reported once. All null owners
    count as one owner, and an owner's null repositories as one repository. Other columns are
    ignored.
    """
    owner = F.struct(F.col(ownership.owner).cast("string").alias("name"))
    repository = owner.withField(
        "repository", F.col(ownership.repository).cast("string")
    )
    texts = repartition_across_cores(
        select_texts(documents, owner.alias("owner"), repository.alias("repository"))
    )
    all_matches = F.concat(
        *(_extract_matches(detector, i) for i, detector in enumerate(detectors))
    )
    matches = texts.select("*", F.posexplode(all_matches).alias("number", "match"))

    is_example = (F.col("n_owners") >= ownership.example_owners) & (
        F.col("n_repositories") >= ownership.example_repositories
    )
    heuristic_verdict = F.expr("if(looks_real, 'live', 'placeholder')")
    verdict = F.when(is_example, "example").otherwise(heuristic_verdict)
    kind = F.lit([detector.kind for detector in detectors])[F.col("priority")]
    is_speculative = F.lit([detector.speculative for detector in detectors])[
        F.col("priority")
    ]

    with ScratchDirectory(documents.sparkSession) as scratch:
        matches = scratch.table(
            matches.select(*DOCUMENT_KEY, "owner", "repository", "number", "match.*")
        )
        ownership_counts = scratch.table(
            matches.filter("value_hash IS NOT NULL")
            .groupBy("value_hash")
            .agg(
                F.count_distinct("owner").alias("n_owners"),
                F.count_distinct("repository").alias("n_repositories"),
            )
        )
        findings = (
            _locate_matches(matches)
            .join(ownership_counts, "value_hash")
            .withColumns({"kind": kind, "verdict": verdict})
            .filter(~is_speculative | (F.col("verdict") == "live"))
        )
        offset_cols = ("start", "end", "byte_start", "byte_end")
        evidence_cols = ("value_hash", "n_owners", "n_repositories")
        return materialise_table(
            findings.select(
                *DOCUMENT_KEY,
                "kind",
                "priority",
                *offset_cols,
                *evidence_cols,
                "verdict"
            )
        )


def redact(
    documents: DataFrame, findings: DataFrame, marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace each of the ``findings`` with ``marker``, preserving all rows and columns.

    Overlapping findings share one marker. Texts with no findings, including nulls, are unchanged.
    """
    preceding_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(
        "byte_start", "byte_end"
    )
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    gaps = (
        findings.withColumn(
            "reached", F.coalesce(F.max("byte_end").over(preceding_window), F.lit(0))
        )
        .withColumn(
            "gap",
            F.expr("if(byte_start >= reached, struct(reached, byte_start), NULL)"),
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.array_sort(F.collect_list("gap")).alias("gaps"),
            F.max("byte_end").alias("tail"),
        )
    )
    # Slice by byte offset for random access; code point offsets require a scan from the start.
    unredacted_segments_sql = """
        array_append(
            transform(gaps, gap -> substring(bytes, gap.reached + 1, gap.byte_start - gap.reached)),
            substring(bytes, tail + 1)
        )::array<string>
    """
    text = F.coalesce(
        F.array_join(F.expr(unredacted_segments_sql), marker), F.col("row.text")
    )
    rows = join_on_document(
        select_row_structs(documents),
        broadcast_if_small(gaps, findings.count()),
        "left",
    )
    rows = rows.withColumn(
        "bytes", evaluate_once(F.col("row.text").cast("string").cast("binary"))
    )
    return rows.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
