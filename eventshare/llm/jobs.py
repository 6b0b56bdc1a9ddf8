"""Jobs that run each operator on a full table and return a result small enough to audit."""

import zlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventshare.llm.credentials import DETECTORS, OwnershipConfig, find_credentials
from eventshare.llm.documents import DOCUMENT_KEY, join_on_document, select_texts
from eventshare.llm.factorisation import FactorisationMachineConfig, QualityModel
from eventshare.llm.hamming_search import find_nearest_codes, sign_code
from eventshare.llm.jaccard_join import SimilarityConfig, find_near_duplicate_groups
from eventshare.llm.mixing import MixtureConfig, mix_sources
from eventshare.llm.packing import PackingConfig, pack_documents, explode_pieces
from eventshare.llm.quality_rules import QualityRules, evaluate_quality
from eventshare.llm.snapshots import ChatFormat, deduplicate_snapshots
from eventshare.llm.suffix_trees import RepeatConfig, remove_repeats
from eventshare.llm.tasks import Batches, Columns, batch_to_columns, map_batches
from eventshare.llm.token_store import StripeLayout, TokenStore
from eventshare.llm.tokens import load_word_vocabulary
from eventshare.runtime import new_output_path
from eventshare.sources.tables import read_table

# The recorded length, bucketed by log2, is the only metadata feature that does not leak the label.
LENGTH_AWARE_CONFIG = FactorisationMachineConfig(metadata=("floor(log2(n_chars))",))


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    packing: PackingConfig = PackingConfig(),
    tokenizers: str | None = None,
) -> DataFrame:
    """Pack the documents into sequences, and list every piece with a checksum of its token ids."""
    documents = read_table(spark, data_dir, "documents")
    sequences = pack_documents(documents, load_word_vocabulary(tokenizers), packing)
    return explode_pieces(sequences).drop("token_ids")


def maximal_conversations(
    spark: SparkSession, data_dir: str, chat: ChatFormat = ChatFormat()
) -> DataFrame:
    """Drop conversations that are a prefix of a longer one, and render the rest for training."""
    return deduplicate_snapshots(read_table(spark, data_dir, "conversations"), chat)


def repeat_removal(
    spark: SparkSession, data_dir: str, rule: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Remove repeated passages, and report each document's removals and remaining-text digest."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"), rule)
    normalised_text = F.trim(F.regexp_replace("text", r"[\x09-\x0D]\s*| \s+", " "))
    digest = F.sha2(normalised_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest, "repeats")


def hamming_neighbours(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest embeddings by the Hamming distance between their sign bits.

    The queries are the embeddings whose id is a multiple of ``query_every``.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    codes = embeddings.select(
        F.col("vec_id").alias("id"), sign_code("embedding").alias("code")
    )
    return find_nearest_codes(codes.filter(F.col("id") % query_every == 0), codes, k)


def quality_verdicts(
    spark: SparkSession, data_dir: str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Check whether each document's structure is typical of its language and source."""
    return evaluate_quality(read_table(spark, data_dir, "documents"), rules).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "distance", "model"),
    )


def _with_checksums(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        token_ids = batch["token_ids"].values.to_numpy().astype("<i4", copy=False)
        offsets = batch["token_ids"].offsets.to_pylist()
        checksums = [
            zlib.crc32(token_ids[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        yield {**batch_to_columns(batch), "ids_crc32": checksums}


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    layout: StripeLayout = StripeLayout(),
    tokenizers: str | None = None,
) -> DataFrame:
    """Write the documents' token ids as ORC, and read back each document's offset and checksum."""
    store = TokenStore(spark, output or new_output_path(spark, "tokens"))
    store.write(
        read_table(spark, data_dir, "documents"),
        load_word_vocabulary(tokenizers),
        layout,
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(store.read(), _with_checksums, schema)


def _collect_span_labels(condition: Column) -> Column:
    span = F.struct(
        "start", "priority", F.concat_ws(":", "kind", "start", "end").alias("label")
    )
    return F.array_join(
        F.array_sort(F.collect_list(F.when(condition, span)))["label"], ","
    )


def credential_spans(
    spark: SparkSession, data_dir: str, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Report each document's credential spans, which of them are live, and how many are examples.

    ``base_sha256`` hashes the spans found by the non-speculative detectors, ignoring ownership.
    """
    documents = read_table(spark, data_dir, "documents")
    base_kinds = [detector.kind for detector in DETECTORS if not detector.speculative]
    kind_filters = {f"n_{kind}": F.col("kind") == kind for kind in base_kinds}
    verdict_filters = {
        f"n_{verdict}": F.col("verdict") == verdict for verdict in ("live", "example")
    }
    summaries = (
        find_credentials(documents, ownership)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in (kind_filters | verdict_filters).items()
            ),
            _collect_span_labels(F.col("kind").isin(base_kinds)).alias("base"),
            _collect_span_labels(F.lit(True)).alias("spans"),
            _collect_span_labels(verdict_filters["n_live"]).alias("live_spans"),
        )
    )
    digest = F.sha2("base", 256).alias("base_sha256")
    return (
        join_on_document(
            select_texts(documents).select(*DOCUMENT_KEY), summaries, "left"
        )
        .fillna(0, [*kind_filters, *verdict_filters])
        .fillna("")
        .select(
            "doc_id", *kind_filters, digest, "spans", *verdict_filters, "live_spans"
        )
    )


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    settings: FactorisationMachineConfig = LENGTH_AWARE_CONFIG,
    threshold: float = 0.7,
) -> DataFrame:
    """Train a quality model on three quarters of the labels, and score every document."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    scores = QualityModel.fit(documents, labels.filter(~is_held_out), settings).score(
        documents
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    mixture: MixtureConfig = MixtureConfig(),
    tokenizers: str | None = None,
) -> DataFrame:
    """Sample documents so that the sources' token shares are close to uniform."""
    documents = read_table(spark, data_dir, "documents")
    return mix_sources(documents, load_word_vocabulary(tokenizers), mixture).drop(
        "digest"
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), rule
    ).drop("digest")
