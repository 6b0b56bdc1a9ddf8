"""Exact nearest-neighbour search over binary codes, using incremental multi-index hashing.

Codes are split into m segments, each with its own hash table. A code within distance
m * (r + 1) - 1 of a query has a segment within distance r of the query's. Each iteration therefore
increments r, and a query finishes once its k-th verified distance is within that bound (Norouzi et
al., "Fast exact search in Hamming space with multi-index hashing", 2014). The tables are
partitioned into *cells* by the leading bits of the segment, and a query is routed only to the cells
within its radius.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventshare.llm.scratch import ScratchDirectory, materialise_table
from eventshare.llm.tasks import (
    Batches,
    Columns,
    lengths_to_offsets,
    map_batches,
    concat_ranges,
    split_by_key,
)
from eventshare.runtime import repartition_across_cores

_MIN_SEGMENT_BITS = 4
_PAIRS_PER_BATCH = 1 << 20


def sign_code(vector: Column | str) -> Column:
    """Encode a vector as one bit per element, padded to whole bytes.

    Positive values map to 1. Negative values, zero, null and NaN map to 0.
    """
    bits = F.transform(
        vector, lambda x: F.when((x > 0) & ~F.isnan(x), "1").otherwise("0")
    )
    octets = F.regexp_extract_all(F.array_join(bits, ""), F.lit(".{1,8}"), 0)
    hex_bytes = F.transform(
        octets, lambda octet: F.lpad(F.conv(F.rpad(octet, 8, "0"), 2, 16), 2, "0")
    )
    return F.unhex(F.array_join(hex_bytes, ""))


def _generate_flip_masks(n_bits: int, min_flips: int, max_flips: int) -> np.ndarray:
    """Return all masks of width ``n_bits`` with ``min_flips`` to ``max_flips`` bits set."""
    popcounts = np.bitwise_count(np.arange(1 << n_bits))
    return np.flatnonzero((popcounts >= min_flips) & (popcounts <= max_flips))


@dataclass(frozen=True)
class _IndexLayout:
    """Index layout with segments of about log2(rows) bits, giving about one bucket per row."""

    bits: int
    rows: int
    slab_rows: int

    @cached_property
    def widths(self) -> list[int]:
        n_segments = math.ceil(
            self.bits / max(self.rows.bit_length(), _MIN_SEGMENT_BITS)
        )
        return [(self.bits + i) // n_segments for i in range(n_segments)]

    @cached_property
    def cell_bits(self) -> int:
        return min((self.rows // self.slab_rows).bit_length(), min(self.widths))

    def covered(self, radius: int) -> int:
        """Return the Hamming distance up to which a search to ``radius`` is exhaustive."""
        return len(self.widths) * (radius + 1) - 1

    def segments(self, codes: pa.Array) -> np.ndarray:
        """Split codes into segment values, as an array of shape (n_segments, n_codes)."""
        octets = np.frombuffer(b"".join(codes.to_pylist()), np.uint8)
        bits = np.unpackbits(octets).reshape(len(codes), -1)
        parts = np.split(bits, np.cumsum(self.widths)[:-1], axis=1)
        return np.array(
            [part @ (1 << np.arange(part.shape[1])[::-1]) for part in parts]
        )


def _route_to_cells(
    batches: Batches, layout: _IndexLayout, radius: int
) -> Iterator[Columns]:
    """Replicate each code to every cell within ``radius``, in each segment's hash table."""
    flip_masks = _generate_flip_masks(layout.cell_bits, 0, radius)
    for batch in batches:
        for chunk in split_by_key(
            batch, np.arange(len(batch)) * len(flip_masks) // _PAIRS_PER_BATCH
        ):
            replicated = chunk.take(np.repeat(np.arange(len(chunk)), len(flip_masks)))
            for segment, values in enumerate(layout.segments(chunk["code"])):
                cell_prefixes = values >> (layout.widths[segment] - layout.cell_bits)
                cells = (
                    segment << layout.cell_bits
                    | (cell_prefixes[:, None] ^ flip_masks).ravel()
                )
                yield {
                    "cell": cells,
                    **{name: replicated[name] for name in batch.schema.names},
                }


class _Slab:
    """A size-bounded shard of one cell's rows, bucketed by the segment's remaining bits."""

    def __init__(self, rows: pa.RecordBatch, layout: _IndexLayout) -> None:
        self._layout = layout
        self._segment, self._head = divmod(
            rows["cell"][0].as_py(), 1 << layout.cell_bits
        )
        self._bucket_bits = layout.widths[self._segment] - layout.cell_bits
        segments = layout.segments(rows["code"])
        buckets = segments[self._segment] % (1 << self._bucket_bits)
        order = np.argsort(buckets)
        self._ids = rows["id"].to_numpy()[order]
        self._segments = segments[:, order]
        self._bounds = lengths_to_offsets(
            np.bincount(buckets, minlength=1 << self._bucket_bits)
        )

    def search(self, queries: pa.RecordBatch, radius: int, k: int) -> Iterator[Columns]:
        """Yield each query's top ``k`` rows among those at segment distance exactly ``radius``."""
        query_segments = self._layout.segments(queries["code"])
        cell_prefixes, query_buckets = np.divmod(
            query_segments[self._segment], 1 << self._bucket_bits
        )
        remaining_flips = radius - np.bitwise_count(cell_prefixes ^ self._head).astype(
            np.int64
        )
        chunk_size = max(1, _PAIRS_PER_BATCH // max(len(self._ids), len(self._bounds)))
        for n_flips in np.unique(remaining_flips):
            flip_masks = _generate_flip_masks(self._bucket_bits, n_flips, n_flips)
            selected = np.flatnonzero(remaining_flips == n_flips)
            for chunk in np.split(
                selected, range(chunk_size, len(selected), chunk_size)
            ):
                buckets = (query_buckets[chunk, None] ^ flip_masks).ravel()
                bucket_sizes = self._bounds[buckets + 1] - self._bounds[buckets]
                query_indices = np.repeat(
                    np.repeat(chunk, len(flip_masks)), bucket_sizes
                )
                row_indices = concat_ranges(self._bounds[buckets], bucket_sizes)
                yield self._verify(
                    queries, query_segments, query_indices, row_indices, k
                )

    def _verify(
        self,
        queries: pa.RecordBatch,
        query_segments: np.ndarray,
        query_indices: np.ndarray,
        rows: np.ndarray,
        k: int,
    ) -> Columns:
        segment_distances = np.bitwise_count(
            query_segments.take(query_indices, axis=1)
            ^ self._segments.take(rows, axis=1)
        )
        distances = segment_distances.sum(axis=0, dtype=np.int32)
        matches = np.flatnonzero(
            distances <= queries["bound"].to_numpy()[query_indices]
        )
        # Emit a row only from the first of its closest segments, to avoid duplicates.
        matches = matches[segment_distances[:, matches].argmin(axis=0) == self._segment]
        matches = matches[
            np.lexsort(
                (self._ids[rows[matches]], distances[matches], query_indices[matches])
            )
        ]
        top_k = matches[
            np.arange(len(matches))
            - np.searchsorted(query_indices[matches], query_indices[matches])
            < k
        ]
        return {
            "code": queries["code"].take(query_indices[top_k]),
            "id": self._ids[rows[top_k]],
            "distance": distances[top_k],
        }


def _probe_slabs(
    batches: Batches, layout: _IndexLayout, radius: int, k: int
) -> Iterator[Columns]:
    """Build and probe each slab in turn. The input must list a slab's rows, then its queries."""

    def iter_chunks() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from split_by_key(batch, batch["stretch"].to_numpy())

    slab = None
    for sort_key, chunks in groupby(
        iter_chunks(), key=lambda chunk: chunk["stretch"][0].as_py()
    ):
        if sort_key % 2 == 0:
            slab = _Slab(pa.concat_batches(list(chunks)), layout)
        else:
            for queries in chunks:
                yield from slab.search(queries, radius, k)


def _find_top_k_per_code(
    codes: DataFrame,
    rows: DataFrame,
    layout: _IndexLayout,
    k: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return each code's ``k`` nearest rows in ``best``, a sorted array of (distance, id)."""
    routed_rows = map_batches(
        rows,
        partial(_route_to_cells, layout=layout, radius=0),
        "cell long, code binary, id long",
    )
    routed_rows = scratch.table(routed_rows)
    slab_counts = scratch.table(
        routed_rows.groupBy("cell").agg(
            F.ceil(F.count("*") / layout.slab_rows).alias("slabs")
        )
    )
    n_cells = len(layout.widths) << layout.cell_bits
    index = scratch.table(
        routed_rows.join(slab_counts, "cell").withColumn(
            "slab", F.expr("pmod(xxhash64(id, code), slabs)")
        )
    )

    empty_best_sql = "cast(array() AS array<struct<distance: int, id: long>>) AS best"
    pending_queries = codes.selectExpr(
        "code", empty_best_sql, f"{layout.bits} AS bound"
    )
    results = []
    for radius in count():
        route = partial(_route_to_cells, layout=layout, radius=radius)
        probes = (
            map_batches(
                pending_queries.drop("best"), route, "cell long, code binary, bound int"
            )
            .join(slab_counts, "cell")
            .withColumn("slab", F.expr("explode(sequence(0, slabs - 1))"))
        )
        rows_and_probes = (
            index.unionByName(probes, allowMissingColumns=True)
            .withColumn(
                "stretch", F.expr(f"2 * (slab * {n_cells} + cell) + int(id IS NULL)")
            )
            .repartition("cell", "slab")
            .sortWithinPartitions("stretch")
        )
        search = partial(_probe_slabs, layout=layout, radius=radius, k=k)
        matches = map_batches(
            rows_and_probes, search, "code binary, distance int, id long"
        )
        distance_window = Window.partitionBy("code").orderBy(
            F.asc_nulls_last("distance"), "id"
        )
        state = scratch.table(
            matches.unionByName(
                pending_queries.selectExpr("code", "inline_outer(best)")
            )
            .withColumn("place", F.row_number().over(distance_window))
            .filter(F.col("place") <= k)
            .groupBy("code")
            .agg(
                F.expr(
                    "sort_array(collect_list(nvl2(id, struct(distance, id), NULL))) AS best"
                )
            )
            .selectExpr(
                "*", f"coalesce(get(best, {k - 1}).distance, {layout.bits}) AS bound"
            )
        )
        is_complete = F.col("bound") <= layout.covered(radius)
        results.append(state.filter(is_complete).withColumn("radius", F.lit(radius)))
        pending_queries = state.filter(~is_complete)
        if pending_queries.isEmpty():
            return reduce(DataFrame.union, results)


def find_nearest_codes(
    queries: DataFrame, rows: DataFrame, k: int = 10, slab_rows: int = 16_384
) -> DataFrame:
    """Find each query's ``k`` nearest rows by Hamming distance. Both need ``id`` and ``code``.

    Returns ``query_id``, a 1-based ``rank``, ``neighbour_id``, ``distance``, and the segment
    ``radius`` at which the result was proven exact. Ties go to the smaller id. Self-matches (same
    id and code as the query) are excluded. With fewer than ``k`` other rows, all are returned.

    Inputs are deduplicated on (id, code), so one id with two codes counts as two rows. Rows and
    queries with a null id, or a null or empty code, are dropped. Shorter codes are padded with zero
    bits. The result is empty if either input is empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with ScratchDirectory(rows.sparkSession) as scratch:
        queries, rows = (
            scratch.table(
                repartition_across_cores(df.selectExpr("bigint(id) AS id", "code"))
            ).filter("id IS NOT NULL AND length(code) > 0")
            for df in (queries, rows)
        )
        code_bytes = queries.union(rows).select(F.max(F.length("code"))).first()[0] or 1
        padded_code = F.expr(f"rpad(code, {code_bytes}, x'00')")
        queries, rows = (
            df.withColumn("code", padded_code).distinct() for df in (queries, rows)
        )

        # Each distinct code is searched once, and only its k + 1 smallest ids can be in any result.
        id_rank = F.row_number().over(Window.partitionBy("code").orderBy("id"))
        rows = scratch.table(
            rows.withColumn("place", id_rank).filter(f"place <= {k + 1}").drop("place")
        )
        layout = _IndexLayout(8 * code_bytes, rows.count(), slab_rows)
        search_k = max(1, min(k + 1, layout.rows))
        codes = scratch.table(queries.select("code").distinct())
        top_k = _find_top_k_per_code(codes, rows, layout, search_k, scratch)

        neighbours_sql = (
            f"slice(filter(best, row -> row.id != id OR row.distance > 0), 1, {k})"
        )
        return materialise_table(
            queries.join(top_k, "code")
            .selectExpr("id", "radius", f"posexplode({neighbours_sql}) AS (place, row)")
            .selectExpr("id", "place + 1", "row.id", "row.distance", "radius")
            .toDF("query_id", "rank", "neighbour_id", "distance", "radius")
        )
