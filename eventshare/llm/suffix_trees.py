"""Removing repeated passages with a sparse suffix tree, built in parts by variable-length prefix.

The tree's symbols are words. It is sparse: of each window's first words, only the one that starts
the least fingerprint, its *anchor*, starts a suffix. Equal windows have equal anchors, so no repeat
is lost (Schleimer et al., "Winnowing", 2003; Khan et al., "A practical algorithm for finding
maximal exact matches in large sequence datasets using sparse suffix arrays", 2009).

1. Prefixes are counted. A suffix with a prefix of its own is a shallow leaf and needs no tree.
2. The other suffixes are cut off where their last window ends, and take along the words back to
   where their first begins. Equal ones share a leaf that counts them.
3. A prefix with too many leaves is lengthened until its subtree fits in memory (Mansour et al.,
   "ERA: efficient serial and parallel suffix tree construction for very long strings", 2011).
4. Tasks build the subtrees from the words themselves. A deep internal node is a repeat that cannot
   grow to the right; it is extended to the left, and kept if it then spans a window.
5. Overlapping repeats are chained within each document into maximal stretches, which are cut out.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventshare.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    join_on_document,
    select_texts,
)
from eventshare.llm.scratch import ScratchDirectory, materialise_table
from eventshare.llm.tasks import (
    Batches,
    Columns,
    lengths_to_offsets,
    to_list_array,
    map_batches,
    map_texts,
    split_by_key,
    is_run_start,
)
from eventshare.llm.words import Words
from eventshare.runtime import repartition_across_cores

_SUFFIX_SCHEMA = "leaf binary, text binary, lead int, prefixes array<long>"
_LEAVES_PER_FOREST = 4_096


@dataclass(frozen=True)
class RepeatConfig:
    """A repeat is at least ``window`` words long; a subtree has at most ``subtree_leaves``."""

    window: int = 35
    subtree_leaves: int = 2_048

    def __post_init__(self) -> None:
        if min(self.window, self.subtree_leaves) < 1:
            raise ValueError("The window and the size of a subtree must be positive")

    @property
    def anchor_depth(self) -> int:
        """How many of a window's words are sure to follow from its anchor on."""
        return (self.window + 2) // 3

    @property
    def reach(self) -> int:
        """How many of a window's words can precede its anchor."""
        return self.window - self.anchor_depth


class _Anchors(NamedTuple):
    """Per anchor: its word, the first word of its first window, and the end of its last."""

    word: np.ndarray
    first: np.ndarray
    end: np.ndarray


def _find_anchors(words: Words, rule: RepeatConfig) -> _Anchors:
    places = np.arange(max(len(words) - rule.anchor_depth + 1, 0))
    least = words.fingerprints(places, rule.anchor_depth) << 32 | places.view(np.uint64)
    width = 1
    while width <= rule.reach:
        step = min(width, rule.reach + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    windows = words.window_starts(rule.window)
    anchors = (least[windows] & 0xFFFFFFFF).view(np.int64)
    is_first = is_run_start(anchors)
    is_last = np.roll(is_first, -1)
    return _Anchors(
        anchors[is_first], windows[is_first], windows[is_last] + rule.window
    )


def _hash_prefixes(words: Words, starts: np.ndarray, longest: int) -> pa.ListArray:
    """Fingerprints of each suffix's first 1, 2, 4, ... and finally ``longest`` words."""
    lengths = [*(1 << power for power in range((longest - 1).bit_length())), longest]
    prints = np.column_stack([words.fingerprints(starts, length) for length in lengths])
    return to_list_array(
        np.arange(len(starts) + 1) * len(lengths), prints.ravel().view(np.int64)
    )


def _find_shallow_leaves(texts: DataFrame, rule: RepeatConfig) -> DataFrame:
    """Per document, the places of the suffixes whose first words start no other suffix."""

    def list_prefixes(block: pa.RecordBatch) -> Columns:
        words = Words(block["text"])
        anchors = _find_anchors(words, rule).word
        rows = words.owners[anchors]
        return {
            **{name: block[name].take(rows) for name in DOCUMENT_KEY},
            "place": anchors - words.bounds[rows],
            "prefix": words.fingerprints(anchors, rule.anchor_depth).view(np.int64),
        }

    return (
        map_texts(
            repartition_across_cores(texts),
            list_prefixes,
            f"{DOCUMENT_KEY_SCHEMA}, place int, prefix long",
        )
        .groupBy("prefix")
        .agg(
            F.count("*").alias("suffixes"),
            *(F.min(name).alias(name) for name in (*DOCUMENT_KEY, "place")),
        )
        .filter("suffixes = 1")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list("place").alias("shallow"))
    )


def _extract_suffixes(block: pa.RecordBatch, rule: RepeatConfig) -> Columns:
    """The block's distinct deep suffixes, each with ``lead`` words before it and its ``uses``."""
    words = Words(block["text"])
    is_deep = np.ones(len(words), bool)
    shallow_rows = pc.list_parent_indices(block["shallow"]).to_numpy()
    is_deep[words.bounds[shallow_rows] + block["shallow"].flatten().to_numpy()] = False
    anchors = _find_anchors(words, rule)
    anchors = _Anchors(*(column[is_deep[anchors.word]] for column in anchors))

    uses = defaultdict(list)
    cuts = (
        anchors.word - anchors.first,
        words.starts[anchors.first],
        words.ends[anchors.end - 1],
    )
    for number, (lead, start, end) in enumerate(
        zip(*(column.tolist() for column in cuts))
    ):
        uses[words.content[start:end], lead].append(number)
    bounds = lengths_to_offsets([len(numbers) for numbers in uses.values()])
    order = np.fromiter(
        (number for numbers in uses.values() for number in numbers), np.int64
    )
    rows = words.owners[anchors.first[order]]
    places = pa.array(anchors.first[order] - words.bounds[rows], pa.int32())
    fields = [*(block[name].take(rows) for name in DOCUMENT_KEY), places]
    return {
        "leaf": [xxhash.xxh3_128_digest(text, seed=lead) for text, lead in uses],
        "text": [text for text, _ in uses],
        "lead": [lead for _, lead in uses],
        "prefixes": _hash_prefixes(
            words, anchors.word[order[bounds[:-1]]], rule.anchor_depth
        ),
        "uses": to_list_array(
            bounds, pa.StructArray.from_arrays(fields, [*DOCUMENT_KEY, "place"])
        ),
    }


def _split_into_windows(block: pa.RecordBatch, rule: RepeatConfig) -> Columns:
    """A suffix for each window of each leaf, whose prefix can grow to the length of a window."""
    words = Words(block["text"])
    windows = words.window_starts(rule.window)
    rows = words.owners[windows]
    spans = zip(
        words.starts[windows].tolist(), words.ends[windows + rule.window - 1].tolist()
    )
    return {
        "leaf": block["leaf"].take(rows),
        "text": [words.content[start:end] for start, end in spans],
        "lead": np.zeros(len(windows), np.int32),
        "prefixes": _hash_prefixes(words, windows, rule.window),
        "shift": windows - words.bounds[rows],
        "suffixes": block["suffixes"].take(rows),
    }


def _with_subtree(
    leaves: DataFrame, rule: RepeatConfig, scratch: ScratchDirectory
) -> DataFrame:
    """Add ``subtree``: the leaf's shortest prefix with few enough leaves, or null if none has."""
    paths = leaves.selectExpr("*", "posexplode(prefixes) AS (level, subtree)")
    paths = paths.selectExpr(
        "leaf", "shift", "subtree", "get(prefixes, level - 1) AS parent"
    )
    sizes = scratch.table(paths.groupBy("subtree", "parent").count())
    fits = F.col("count") <= rule.subtree_leaves
    crowded = sizes.filter(~fits).selectExpr("subtree AS parent")
    lengthened = sizes.join(crowded, "parent", "left_semi")
    roots = sizes.filter("parent IS NULL").unionByName(lengthened).filter(fits)
    homes = paths.join(roots, "subtree", "left_semi").drop("parent")
    return leaves.drop("prefixes").join(homes, ["leaf", "shift"], "left")


def _partition(
    leaves: DataFrame, rule: RepeatConfig, scratch: ScratchDirectory
) -> DataFrame:
    """Give every leaf a ``subtree`` of bounded size that holds all it can share a window with."""
    placed = scratch.table(_with_subtree(leaves, rule, scratch))
    unplaced = placed.filter("subtree IS NULL")
    if unplaced.isEmpty():
        return placed
    schema = f"{_SUFFIX_SCHEMA}, shift int, suffixes long"
    windows = scratch.table(
        map_texts(unplaced, partial(_split_into_windows, rule=rule), schema)
    )
    # A whole window that is still crowded is itself a deep node, so its leaves can go anywhere.
    windows = _with_subtree(windows, rule, scratch).withColumns(
        {
            "suffixes": F.expr("if(subtree IS NULL, greatest(suffixes, 2), suffixes)"),
            "subtree": F.coalesce("subtree", F.xxhash64("leaf", "shift")),
        }
    )
    return placed.filter("subtree IS NOT NULL").unionByName(windows)


class _SuffixTree:
    """The compact trie of some paths, held as its leaves in order and the depths where they part.

    This is the enhanced suffix array of Abouelhoda et al., 2004: a node is a run of neighbouring
    leaves that part no higher than its depth.
    """

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        steps = np.arange(lengths.max() + 1)
        paths = symbols.take(starts[:, None] + steps, mode="clip") * (
            steps < lengths[:, None]
        )
        self._order = np.argsort(paths.view(f"V{paths.strides[0]}").ravel())
        ordered = paths[self._order]
        self._parting_depths = (
            (ordered[1:] != ordered[:-1]) | (ordered[1:] == 0)
        ).argmax(axis=1)

    def nodes_at(self, depth: int) -> np.ndarray:
        """For each leaf, the number of its highest ancestor that is at least ``depth`` deep."""
        nodes = np.empty(len(self._order), np.int64)
        nodes[self._order] = lengths_to_offsets(self._parting_depths < depth)
        return nodes


def _find_repeats_in_forest(forest: pa.RecordBatch, rule: RepeatConfig) -> Columns:
    """The words of each leaf that repeated windows cover; all hold its anchor, so they join."""
    words = Words(forest["text"])
    symbols = words.symbols()
    lead, shift, suffixes = (
        forest[name].to_numpy() for name in ("lead", "shift", "suffixes")
    )
    anchors = words.bounds[:-1] + lead
    depth = words.counts - lead
    rightwards = _SuffixTree(symbols, anchors, depth)
    leftwards = _SuffixTree(symbols[::-1], len(words) - anchors, lead)

    first, end = np.zeros((2, len(lead)), np.int64)
    for left in range(lead.max() + 1):
        right = rule.window - left
        leaves = np.flatnonzero((lead >= left) & (depth >= right))
        nodes = rightwards.nodes_at(right) * len(lead) + leftwards.nodes_at(left)
        node = np.unique(nodes[leaves], return_inverse=True)[1]
        repeated = leaves[np.bincount(node, suffixes[leaves])[node] > 1]
        first[repeated] = lead[repeated] - left
        end[repeated] = np.maximum(end[repeated], lead[repeated] + right)
    found = np.flatnonzero(end)
    return {
        "leaf": forest["leaf"].take(found),
        "first": (shift + first)[found],
        "end": (shift + end)[found],
    }


def _search_subtrees(batches: Batches, rule: RepeatConfig) -> Iterator[Columns]:
    """Build several small subtrees at a time, as the branches of one forest."""
    forest: list[pa.RecordBatch] = []
    for batch in batches:
        waiting = pa.concat_batches([*forest, batch])
        opens = is_run_start(waiting["subtree"].to_numpy())
        first_leaves = np.flatnonzero(opens)[np.cumsum(opens) - 1]
        *complete, unfinished = split_by_key(
            waiting, first_leaves // _LEAVES_PER_FOREST
        )
        yield from (_find_repeats_in_forest(each, rule) for each in complete)
        forest = [unfinished]
    yield from (_find_repeats_in_forest(each, rule) for each in forest)


def _find_repeated_spans(texts: DataFrame, rule: RepeatConfig) -> DataFrame:
    """Per document with any: ``spans`` of words, which may overlap, that cover all its repeats."""
    schema = (
        f"{_SUFFIX_SCHEMA}, uses array<struct<doc_id: long, digest: long, place: int>>"
    )
    with ScratchDirectory(texts.sparkSession) as scratch:
        marked = join_on_document(
            texts, scratch.table(_find_shallow_leaves(texts, rule)), "left"
        )
        cut = scratch.table(
            map_texts(marked, partial(_extract_suffixes, rule=rule), schema)
        )
        content = (F.first(name).alias(name) for name in ("text", "lead", "prefixes"))
        leaves = cut.groupBy("leaf").agg(
            *content, F.sum(F.size("uses")).alias("suffixes")
        )
        leaves = _partition(
            scratch.table(leaves.withColumn("shift", F.lit(0))), rule, scratch
        )
        repeats = map_batches(
            leaves.repartition("subtree").sortWithinPartitions("subtree"),
            partial(_search_subtrees, rule=rule),
            "leaf binary, first int, end int",
        )
        span = F.expr("named_struct('first', place + first, 'end', place + end)")
        uses = cut.select("leaf", F.inline("uses")).join(repeats, "leaf")
        return materialise_table(
            uses.groupBy(*DOCUMENT_KEY).agg(F.collect_set(span).alias("spans"))
        )


def _remove_spans(block: pa.RecordBatch) -> Columns:
    words = Words(block["text"])
    offsets = words.bounds[pc.list_parent_indices(block["spans"]).to_numpy()]
    first, end = (
        offsets + side.to_numpy() for side in block["spans"].flatten().flatten()
    )
    is_removed = words.covered(first, end)

    opens = is_run_start(words.owners * 2 + is_removed)
    first = np.flatnonzero(opens & is_removed)
    last = np.flatnonzero(np.roll(opens, -1) & is_removed)
    rows = words.owners[first]
    bounds = np.searchsorted(rows, np.arange(len(block) + 1))
    cuts = (
        np.column_stack([words.starts[first], words.ends[last]])
        - words.text_starts[rows, None]
    )
    texts = []
    for text, start, stop in zip(words.texts, bounds, bounds[1:]):
        edges = [0, *cuts[start:stop].ravel().tolist(), len(text)]
        texts.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
    stretches = [first - words.bounds[rows], last + 1 - words.bounds[rows]]
    return {
        "doc_id": block["doc_id"],
        "text": [text.decode(errors="replace") for text in texts],
        "n_words": words.counts,
        "n_removed": words.count_per_text(is_removed),
        "repeats": to_list_array(
            bounds, pa.StructArray.from_arrays(stretches, ["first", "end"])
        ),
    }


def remove_repeats(
    documents: DataFrame, rule: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Remove every word inside a window whose words also occur elsewhere, in any document.

    Returns per row its ``doc_id``, the ``text`` that is left with its white space, ``n_words``,
    ``n_removed``, and the maximal stretches of words that went as ``repeats``. Words are compared
    exactly, and all occurrences go, so copies and repeated rows lose everything unless they are
    shorter than a window. A null text comes back empty, ids may be null or used twice, no
    documents give no rows, and other columns are ignored.
    """
    texts = select_texts(documents)
    schema = """
        doc_id long, text string, n_words long, n_removed long,
        repeats array<struct<first: long, end: long>>
    """
    marked = join_on_document(texts, _find_repeated_spans(texts, rule), "left")
    return map_texts(marked, _remove_spans, schema)
