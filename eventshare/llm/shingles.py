"""Word shingle sets and counts of the shingles exclusive to each text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventshare.llm.tasks import (
    Columns,
    lengths_to_offsets,
    map_texts,
    concat_ranges,
    sorted_distinct,
)
from eventshare.llm.words import Words

# Two independent content hashes; exact duplicates share the same key.
TEXT_KEY = ["digest", "second_digest"]


def compute_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``size``-word shingles.

    Case folding is ASCII-only. A text with fewer than ``size`` words produces a single shingle,
    and a text with no words produces none.
    """
    words = Words(texts, fold_case=True)
    shingle_counts = np.maximum(words.counts - size + 1, np.minimum(words.counts, 1))
    shingle_lengths = np.repeat(np.minimum(words.counts, size), shingle_counts)
    hashes = words.fingerprints(
        concat_ranges(words.bounds[:-1], shingle_counts), shingle_lengths
    )
    return [
        sorted_distinct(text_hashes)
        for text_hashes in np.split(hashes, lengths_to_offsets(shingle_counts)[1:-1])
    ]


def count_exclusive_shingles(
    texts: DataFrame, size: int, sample_percent: int
) -> DataFrame:
    """Return ``n_private`` per ``TEXT_KEY``, a lower bound on the shingles found only in that text.

    Only ``sample_percent`` of the hash space is sampled, but every text uses the same sample, so
    the bound is guaranteed.
    """

    def sample_shingles(block: pa.RecordBatch) -> Columns:
        shingle_sets = compute_shingle_sets(block["text"], size)
        hashes = np.concatenate(shingle_sets)
        is_sampled = hashes % 100 < sample_percent
        row_indices = np.repeat(
            np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
        )[is_sampled]
        text_keys = {name: block[name].take(row_indices) for name in TEXT_KEY}
        return {"shingle": hashes[is_sampled].view(np.int64), **text_keys}

    is_exclusive_sql = " AND ".join(f"min({name}) = max({name})" for name in TEXT_KEY)
    return (
        map_texts(
            texts, sample_shingles, "shingle long, digest long, second_digest int"
        )
        .groupBy("shingle")
        .agg(
            F.expr(is_exclusive_sql).alias("is_private"),
            *(F.min(name).alias(name) for name in TEXT_KEY),
        )
        .filter("is_private")
        .groupBy(*TEXT_KEY)
        .agg(F.count("*").alias("n_private"))
    )
