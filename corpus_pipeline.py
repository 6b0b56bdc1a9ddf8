"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``. All but the last preserve
the input columns, including any extra ones. An empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventshare.llm.credentials import find_credentials, redact
from eventshare.llm.jaccard_join import (
    find_near_duplicate_groups,
    select_representatives,
)
from eventshare.llm.mixing import MixtureConfig, select_sampled_documents, mix_sources
from eventshare.llm.packing import pack_documents, explode_pieces
from eventshare.llm.quality_rules import filter_accepted_documents, evaluate_quality
from eventshare.llm.scratch import ScratchDirectory, materialise_table
from eventshare.llm.tokens import load_word_vocabulary
from eventshare.sources.tables import read_table

# Mixing runs after deduplication, so balance sources by downsampling rather than repeating text.
MIXTURE = MixtureConfig(budget=0.8, max_epochs=1.0)


def drop_outliers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the quality rules, dropping null and empty texts. Duplicates share a verdict."""
    return filter_accepted_documents(docs, evaluate_quality(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group. Texts without words are retained."""
    return select_representatives(docs, find_near_duplicate_groups(docs))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact live credentials, but not common examples. Keep all rows, including null texts."""
    live_credentials = find_credentials(docs).filter("verdict = 'live'")
    return redact(docs, live_credentials).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the largest sources to meet the token budget. Null counts as a source."""
    return select_sampled_documents(
        docs, mix_sources(docs, load_word_vocabulary(), MIXTURE)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents and return one row per piece, with its token ids and sequence position."""
    return explode_pieces(pack_documents(docs, load_word_vocabulary()))


STAGES = [
    ("quality_rules", drop_outliers),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_credentials),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, each reading the previous stage's Parquet output."""
    docs = read_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    with ScratchDirectory(spark) as scratch:
        for _, stage in preprocessing_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialise_table(final_stage(spark, docs, sf_dir))
