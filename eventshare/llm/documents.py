"""The composite document key, with helpers for selecting and joining on it.

Ids may be null or duplicated, so a document is keyed by its ``doc_id`` and the ``digest`` of its
text. Operators select the columns they need first to avoid name collisions with other columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_KEY = ("doc_id", "digest")
DOCUMENT_KEY_SCHEMA = "doc_id long, digest long"


def _key() -> list[Column]:
    digest = F.xxhash64(F.col("text").cast("string"))
    return [F.col("doc_id").cast("long").alias("doc_id"), digest.alias("digest")]


def select_texts(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``digest``, ``text`` and ``extra_cols``. Null text becomes empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(*_key(), text.alias("text"), *extra_cols)


def select_row_structs(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``digest`` and a ``row`` struct containing all input columns."""
    return documents.select(*_key(), F.struct("*").alias("row"))


def join_on_document(
    left: DataFrame, right: DataFrame, how: str, distinct: bool = False
) -> DataFrame:
    """Perform a null-safe join on ``doc_id`` and ``digest``.

    If ``distinct`` is set, deduplicate the left side on the join key first.
    """
    join_key = F.struct(*DOCUMENT_KEY)
    keyed_left = left.withColumn("document", join_key)
    if distinct:
        keyed_left = keyed_left.dropDuplicates(["document"])
    return keyed_left.join(
        right.withColumn("document", join_key).drop(*DOCUMENT_KEY), "document", how
    ).drop("document")
