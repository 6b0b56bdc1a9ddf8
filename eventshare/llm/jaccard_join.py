"""Near-duplicate grouping with an exact, size-aware Jaccard self-join on word shingles.

The join uses prefix filtering: with shingles sorted by ascending frequency, two similar sets share
two shingles in their prefixes. Sets with a short prefix are *light*: they enumerate its shingle
pairs and are joined on those. The others are *heavy*: they scan the inverted list of each prefix
shingle and count the overlaps. The boundary is chosen to minimise the estimated cost (Deng et al.,
"Overlap set similarity joins with theoretical guarantees", 2018).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventshare.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    join_on_document,
    select_texts,
    select_row_structs,
)
from eventshare.llm.scratch import ScratchDirectory, materialise_table
from eventshare.llm.shingles import (
    TEXT_KEY,
    count_exclusive_shingles,
    compute_shingle_sets,
)
from eventshare.llm.tasks import (
    Columns,
    lengths_to_offsets,
    batch_to_columns,
    to_list_array,
    map_texts,
)
from eventshare.operators.graph import find_component_representatives
from eventshare.runtime import repartition_across_cores

# Most texts have too many exclusive shingles to match any other. To rule them out, the prefilter
# checks the percentage of shingles that may differ in a match, plus this many percentage points.
_PREFILTER_MARGIN = 10

_SUBSET_SIZE = 2
# An enumerated subset is a row in several shuffles, whereas a scanned posting is one comparison.
_SUBSET_COST = 8
_MAX_LIGHT_PREFIX_LENGTH = 64

# Two postings are joined only if each of these flags is set on at least one of them.
_SCANS, _CAN_BE_SMALLER, _SEEKS = 1, 2, 4
_ALL_FLAGS = _SCANS | _CAN_BE_SMALLER | _SEEKS


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard index of at
    least ``percent`` percent. ``boundary`` is the maximum prefix length of a light set. It affects
    only performance, and is chosen automatically if None.
    """

    shingle_words: int = 5
    percent: int = 80
    boundary: int | None = None

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the percentage must be from 1 to 100"
            )

    def least_overlap(self, size: str, other_size: str) -> str:
        """Return SQL for the minimum overlap that two sets of these sizes need to match."""
        divisor = 100 + self.percent
        return (
            f"({self.percent} * ({size} + {other_size}) + {divisor - 1}) DIV {divisor}"
        )


def _build_candidate_sets(block: pa.RecordBatch, rule: SimilarityConfig) -> Columns:
    """Compute each text's shingle set, with its size and hash.

    ``shingles`` is left empty for texts with too many exclusive shingles to match any other.
    """
    sets = compute_shingle_sets(block["text"], rule.shingle_words)
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    max_shared = sizes - block["n_private"].fill_null(0).to_numpy()
    is_candidate = 100 * max_shared >= rule.percent * sizes
    shingles = np.concatenate(sets)[np.repeat(is_candidate, sizes)].view(np.int64)
    return {
        **batch_to_columns(block),
        "size": sizes,
        "set_id": [
            xxhash.xxh3_128_digest(shingle_set) if len(shingle_set) else None
            for shingle_set in sets
        ],
        "shingles": to_list_array(lengths_to_offsets(sizes * is_candidate), shingles),
    }


def _build_prefixes(
    sets: DataFrame, rule: SimilarityConfig, scratch: ScratchDirectory
) -> DataFrame:
    """Build each set's ``prefix`` of rarest shingles, omitting the ``skipped`` exclusive ones."""
    set_shingles = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    frequencies = scratch.table(
        set_shingles.groupBy("shingle").count().filter("count > 1")
    )
    prefix_length = (
        f"size - ({rule.percent} * size + 99) DIV 100 + {_SUBSET_SIZE} - skipped"
    )
    return scratch.table(
        set_shingles.join(frequencies, "shingle")
        .groupBy("node", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("shared"),
            (F.sum(F.log("count")) / F.col("size")).alias("typicality"),
        )
        .filter(f"100L * size(shared) >= {rule.percent} * size")
        .withColumn("skipped", F.expr("size - size(shared)"))
        .withColumn("prefix", F.expr(f"slice(shared, 1, {prefix_length})"))
        .withColumn(
            "scan_cost", F.expr("aggregate(prefix.count, 0L, (sum, n) -> sum + n - 1)")
        )
        .selectExpr(
            "node",
            "size",
            "typicality",
            "skipped",
            "scan_cost",
            "prefix.shingle AS prefix",
        )
    )


def choose_prefix_boundary(prefixes: DataFrame) -> int:
    """Return the prefix length up to which enumerating subsets saves most over scanning lists."""
    length = F.size("prefix")
    saving = F.col("scan_cost") - _SUBSET_COST * length * (length - 1) / 2
    savings_by_length = dict(
        prefixes.filter(length <= _MAX_LIGHT_PREFIX_LENGTH)
        .groupBy(length)
        .agg(F.sum(saving))
        .collect()
    )
    return int(
        np.cumsum(
            [savings_by_length.get(n, 0) for n in range(_MAX_LIGHT_PREFIX_LENGTH + 1)]
        ).argmax()
    )


def _build_postings(
    prefixes: DataFrame, rule: SimilarityConfig, boundary: int
) -> DataFrame:
    """Build a posting for each prefix shingle and, for light sets, each pair of prefix shingles.

    ``worth`` is the number of shingles in a posting's key. ``room`` is an upper bound on its set's
    overlap with another, assuming the key is among the first shingles that they have in common.
    """
    needs_subset = f"{rule.percent} * size > 100 * {_SUBSET_SIZE - 1}"
    pair_postings_sql = f"""
        flatten(transform(prefix, (last, place) -> transform(
            slice(prefix, 1, place),
            first -> named_struct('key', xxhash64(first, last), 'place', place, 'worth', 2))))
    """
    single_postings_sql = """
        transform(prefix, (key, place) -> named_struct('key', key, 'place', place, 'worth', 1))
    """
    smaller_prefix_length = (
        f"size - {rule.least_overlap('size', 'size')} + {_SUBSET_SIZE}"
    )
    return (
        prefixes.withColumn(
            "is_light", F.expr(f"size(prefix) <= {boundary:d} AND {needs_subset}")
        )
        .selectExpr(
            "*",
            f"inline(concat({single_postings_sql}, if(is_light, {pair_postings_sql}, array())))",
        )
        .withColumn("place", F.expr("skipped + place"))
        .selectExpr(
            *("key", "node", "size", "typicality", "worth"),
            f"least(size, size - place + {_SUBSET_SIZE - 1}) AS room",
            f"if(is_light AND worth = 1, 0, {_SCANS})"
            f" + if(place < {smaller_prefix_length}, {_CAN_BE_SMALLER}, 0) AS traits",
        )
    )


def _find_candidate_pairs(postings: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Find pairs of sets that share a subset but have different ``label`` values.

    At least one of each two joined postings must be a probe, as marked by ``seeks``.
    """
    postings = postings.withColumn("traits", F.expr(f"traits + if(seeks, {_SEEKS}, 0)"))
    compatible_flags = (
        f"filter(sequence(0, {_ALL_FLAGS}), other -> (other | traits) = {_ALL_FLAGS})"
    )
    probes = postings.filter("seeks").withColumn(
        "traits", F.expr(f"explode({compatible_flags})")
    )
    min_overlap = rule.least_overlap("a.size", "b.size")
    return (
        probes.alias("a")
        .join(postings.alias("b"), ["key", "traits"])
        .filter("a.label != b.label AND (NOT b.seeks OR a.node < b.node)")
        .filter(f"least(a.room, b.room) >= {min_overlap}")
        .groupBy(
            F.least("a.node", "b.node").alias("source"),
            F.greatest("a.node", "b.node").alias("target"),
            F.least("a.label", "b.label").alias("low_label"),
            F.greatest("a.label", "b.label").alias("high_label"),
        )
        .agg(
            F.expr(
                f"sum(a.worth) >= least({_SUBSET_SIZE}, min({min_overlap})) AS shares_subset"
            )
        )
        .filter("shares_subset")
    )


def _verified(pairs: DataFrame, sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return an edge between the labels of each pair that meets the similarity threshold."""
    for side in ("source", "target"):
        pairs = pairs.join(
            sets.selectExpr(f"node AS {side}", f"shingles AS {side}_set"), side
        )
    min_overlap = rule.least_overlap("bigint(size(source_set))", "size(target_set)")
    matches = pairs.filter(
        f"size(array_intersect(source_set, target_set)) >= {min_overlap}"
    )
    return matches.selectExpr("low_label AS source", "high_label AS target")


def _update_labels(rows: DataFrame, representatives: DataFrame) -> DataFrame:
    joined = rows.join(representatives.toDF("label", "leader"), "label", "left")
    return joined.withColumn("label", F.coalesce("leader", "label")).drop("leader")


def _select_pivots(postings: DataFrame) -> DataFrame:
    """Select the set with the highest ``typicality`` as the ``pivot`` of each multi-set list.

    ``offer`` holds the pivot's posting, which is used to prune the others.
    """
    pivot = F.max_by(F.struct("node", "size", "room", "traits"), "typicality")
    return (
        postings.groupBy("key")
        .agg(F.count("*").alias("members"), pivot.alias("offer"))
        .filter("members > 1")
        .selectExpr("key", "offer.node AS pivot", "offer")
    )


def _summarise_minority_groups(
    labelled_postings: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Find the ``largest`` group in each inverted list that spans several groups.

    ``offer`` holds the most permissive bounds across the other groups, which are used for pruning.
    """
    agg_funcs = {"size": F.min, "room": F.max, "traits": F.bit_or}
    bounds = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    groups = scratch.table(
        labelled_postings.groupBy("key", "label").agg(
            F.count("*").alias("sets"), *bounds
        )
    )
    multi_group_keys = scratch.table(
        groups.groupBy("key")
        .agg(F.count("*").alias("labels"), F.max_by("label", "sets").alias("largest"))
        .filter("labels > 1")
    )
    return (
        groups.join(multi_group_keys, "key")
        .filter("label != largest")
        .groupBy("key", "largest")
        .agg(F.struct(*bounds).alias("offer"))
    )


def _label_components(
    postings: DataFrame,
    sets: DataFrame,
    rule: SimilarityConfig,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Assign each ``set_id`` the ``label`` of its connected component.

    In the first pass only each inverted list's pivot probes for matches, which merges a large
    cluster of near-duplicates in linear time. In the second, every set outside its list's largest
    group probes. Pairs that neither pass compares are already in the same group, so the components
    are exact. Each pass prunes the postings that cannot match even under the most permissive
    bounds (``offer``) of their list's probes.
    """
    can_match = f"""
        (traits | offer.traits | {_SEEKS}) = {_ALL_FLAGS}
        AND least(room, offer.room) >= {rule.least_overlap("size", "offer.size")}
    """

    def find_representatives(
        labelled_postings: DataFrame, keys: DataFrame, probe_condition: str
    ) -> DataFrame:
        active_postings = (
            labelled_postings.join(scratch.table(keys), "key")
            .withColumn("seeks", F.expr(probe_condition))
            .filter(f"seeks OR ({can_match})")
        )
        edges = scratch.table(
            _verified(_find_candidate_pairs(active_postings, rule), sets, rule)
        )
        return (
            edges
            if edges.isEmpty()
            else find_component_representatives(edges, scratch.table)
        )

    self_labelled = postings.withColumn("label", F.col("node"))
    first_pass = scratch.table(
        find_representatives(self_labelled, _select_pivots(postings), "node = pivot")
    )
    relabelled = scratch.table(_update_labels(self_labelled, first_pass))
    second_pass = find_representatives(
        relabelled, _summarise_minority_groups(relabelled, scratch), "label != largest"
    )
    return _update_labels(
        _update_labels(sets.selectExpr("set_id", "node AS label"), first_pass),
        second_pass,
    )


def find_near_duplicate_groups(
    documents: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Each row gets ``n_shingles`` and ``component_id``, the smallest id in its group.
    ``is_representative`` marks the document with that id; ties are broken by digest, and duplicate
    rows get the same flag. A text that is null or has no words matches nothing. A null id is used
    only if a group has no other. Empty input gives an empty result. Other columns are ignored.
    """
    texts = repartition_across_cores(select_texts(documents)).withColumn(
        "second_digest", F.hash("text")
    )
    schema = f"{DOCUMENT_KEY_SCHEMA}, size long, set_id binary, shingles array<long>"
    with ScratchDirectory(documents.sparkSession) as scratch:
        exclusive_counts = count_exclusive_shingles(
            texts, rule.shingle_words, 100 - rule.percent + _PREFILTER_MARGIN
        )
        texts_with_counts = texts.join(
            scratch.table(exclusive_counts), TEXT_KEY, "left"
        )
        document_sets = scratch.table(
            map_texts(
                texts_with_counts, partial(_build_candidate_sets, rule=rule), schema
            )
        )
        sets = scratch.table(
            document_sets.filter("size(shingles) > 0")
            .dropDuplicates(["set_id"])
            .select(
                F.monotonically_increasing_id().alias("node"),
                "set_id",
                "size",
                "shingles",
            )
        )
        prefixes = _build_prefixes(sets, rule, scratch)
        boundary = (
            choose_prefix_boundary(prefixes) if rule.boundary is None else rule.boundary
        )
        labels = _label_components(
            scratch.table(_build_postings(prefixes, rule, boundary)),
            sets,
            rule,
            scratch,
        )

        group_id_sql = "coalesce(string(label), hex(set_id), to_json(struct(doc_id, digest))) AS group_id"
        grouped = scratch.table(
            document_sets.join(labels, "set_id", "left").selectExpr(
                *DOCUMENT_KEY, "size", group_id_sql
            )
        )
        sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), *DOCUMENT_KEY)
        representatives = scratch.table(
            grouped.groupBy("group_id").agg(F.min(sort_key).alias("leader"))
        )
        return materialise_table(
            grouped.join(representatives, "group_id").select(
                *DOCUMENT_KEY,
                F.col("size").alias("n_shingles"),
                F.col("leader.doc_id").alias("component_id"),
                (sort_key == F.col("leader")).alias("is_representative"),
            )
        )


def select_representatives(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Return one full row of ``documents`` per group from :func:`find_near_duplicate_groups`."""
    representative_keys = groups.filter("is_representative").select(*DOCUMENT_KEY)
    representatives = join_on_document(
        select_row_structs(documents), representative_keys, "left_semi", distinct=True
    )
    return representatives.select("row.*")
