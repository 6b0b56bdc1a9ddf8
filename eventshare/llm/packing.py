"""Hierarchical multi-length packing of documents into balanced training steps.

Based on Yao et al., "Hierarchical Balance Packing", 2025. Each task packs its own partition in
bounded windows, so token ids are never shuffled and no source or id can become a hot key.
"""

import random
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count
from operator import attrgetter
from typing import NamedTuple, Self

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventshare.llm.documents import select_texts
from eventshare.llm.tasks import Batches, Columns, map_batches, split_text_blocks
from eventshare.llm.tokens import Vocabulary
from eventshare.runtime import repartition_across_cores

_ID_BYTES = 4
_SEQUENCE_SCHEMA = """
    sequence_id long, step_id long, rank int, context int, n_tokens int, attention_cost long,
    token_ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>
"""
_TEXT_BYTES_PER_TOKEN = 3
_TASK_ID_SHIFT = 33
_LENGTH = attrgetter("length")
_ROOM = attrgetter("room")


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. ``tiers`` are the context lengths, each dividing the next.

    Each of the ``ranks`` devices processes ``tiers[-1]`` tokens per step. A task packs
    ``window_tokens`` at a time: a larger window splits fewer documents but uses more memory.
    """

    tiers: tuple[int, ...] = (512, 1024, 2048)
    ranks: int = 8
    window_tokens: int = 2_000_000
    seed: int = 0

    def __post_init__(self) -> None:
        if min(*self.tiers, self.ranks, self.window_tokens) < 1 or not self.tiers:
            raise ValueError("Tiers, ranks and the window must be positive")
        if any(
            longer <= shorter or longer % shorter
            for shorter, longer in zip(self.tiers, self.tiers[1:])
        ):
            raise ValueError("Each tier must be a larger multiple of the one before it")


class _Piece(NamedTuple):
    doc_id: int | None
    ids: np.ndarray
    start: int
    length: int

    def cut(self, length: int) -> tuple[Self, Self]:
        remainder = self._replace(
            start=self.start + length, length=self.length - length
        )
        return self._replace(length=length), remainder


@dataclass
class _Sequence:
    context: int
    room: int
    pieces: list[_Piece] = field(default_factory=list)
    attention_cost: int = 0

    def add(self, piece: _Piece) -> None:
        self.pieces.append(piece)
        self.room -= piece.length
        self.attention_cost += piece.length**2


_Step = list[tuple[int, _Sequence]]


def _split_to_context_length(
    pieces: Iterable[_Piece], context_length: int
) -> Iterator[_Piece]:
    for piece in pieces:
        while piece.length > context_length:
            head, piece = piece.cut(context_length)
            yield head
        yield piece


def _pack_best_fit(pieces: Iterable[_Piece], context_length: int) -> list[_Sequence]:
    sequences: list[_Sequence] = []
    for piece in pieces:
        index = bisect_left(sequences, piece.length, key=_ROOM)
        sequence = (
            sequences.pop(index)
            if index < len(sequences)
            else _Sequence(context_length, context_length)
        )
        sequence.add(piece)
        insort(sequences, sequence, key=_ROOM)
    return sequences


def _fill_gaps(sequences: list[_Sequence], candidates: list[_Piece]) -> None:
    """Move the longest ``candidates`` that fit into each gap. They must be sorted by length."""
    for sequence in sequences:
        while n_fitting := bisect_right(candidates, sequence.room, key=_LENGTH):
            sequence.add(candidates.pop(n_fitting - 1))


def _consolidate_sequences(
    sequences: list[_Sequence], n_keep: int
) -> tuple[list[_Sequence], list[_Piece]]:
    """Fill the ``n_keep`` fullest sequences from the others; return them and any leftovers."""
    fullest_first = sorted(sequences, key=_ROOM)
    leftovers = [
        piece for sequence in fullest_first[n_keep:] for piece in sequence.pieces
    ]
    for sequence in fullest_first[:n_keep]:
        while sequence.room:
            piece = leftovers.pop()
            if piece.length > sequence.room:
                piece, remainder = piece.cut(sequence.room)
                leftovers.append(remainder)
            sequence.add(piece)
    return fullest_first[:n_keep], leftovers


def _build_balanced_steps(
    sequences: list[_Sequence], n_ranks: int, step_size: int
) -> Iterator[_Step]:
    """Group sequences of similar attention cost into steps and assign ranks in snake order."""
    sorted_by_cost = sorted(sequences, key=attrgetter("attention_cost"), reverse=True)
    rank_order = [*range(n_ranks), *reversed(range(n_ranks))]
    for start in range(0, len(sorted_by_cost), step_size):
        step_sequences = enumerate(sorted_by_cost[start : start + step_size])
        yield [
            (rank_order[i % len(rank_order)], sequence)
            for i, sequence in step_sequences
        ]


def _plan_window(
    pending: list[_Piece], config: PackingConfig, is_last: bool
) -> tuple[list[_Step], list[_Piece]]:
    """Pack each tier, longest first; return the steps and the carryover for the next window."""
    steps: list[_Step] = []
    carryover: list[_Piece] = []
    for context_length, shorter_tier in reversed(
        list(zip(config.tiers, (0, *config.tiers)))
    ):
        pending = sorted(_split_to_context_length(pending, context_length), key=_LENGTH)
        split_index = bisect_right(pending, shorter_tier, key=_LENGTH)
        pending, tier_pieces = pending[:split_index], pending[split_index:]
        sequences = _pack_best_fit(reversed(tier_pieces), context_length)
        _fill_gaps(sequences, pending)

        step_size = config.ranks * config.tiers[-1] // context_length
        n_fillable = (
            sum(context_length - sequence.room for sequence in sequences)
            // context_length
        )
        n_keep = n_fillable if is_last else n_fillable - n_fillable % step_size
        sequences, leftovers = _consolidate_sequences(sequences, n_keep)
        if not is_last:
            carryover += leftovers
        elif shorter_tier:
            pending += leftovers
        else:
            sequences += _pack_best_fit(leftovers, context_length)
        steps += _build_balanced_steps(sequences, config.ranks, step_size)
    return steps, carryover


def _plan_stream(
    batches: Batches, vocabulary: Vocabulary, config: PackingConfig
) -> Iterator[list[_Step]]:
    pending: list[_Piece] = []
    n_new_tokens = 0
    for block in split_text_blocks(batches):
        encoded = vocabulary.encode(block["text"])
        documents = np.split(
            encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[1:-1]
        )
        for doc_id, token_ids in zip(block["doc_id"].to_pylist(), documents):
            pending.append(
                _Piece(doc_id, token_ids.astype(f"<u{_ID_BYTES}"), 0, len(token_ids))
            )
            n_new_tokens += len(token_ids)
            if n_new_tokens >= config.window_tokens:
                steps, pending = _plan_window(pending, config, is_last=False)
                n_new_tokens = 0
                yield steps
    yield _plan_window(pending, config, is_last=True)[0]


def _sequence_to_row(sequence: _Sequence) -> Columns:
    pieces, token_chunks, offset = [], [], 0
    for doc_id, token_ids, start, length in sequence.pieces:
        pieces.append((doc_id, start, length, len(token_ids), offset))
        token_chunks.append(token_ids[start : start + length])
        offset += length
    return {
        "context": sequence.context,
        "n_tokens": offset,
        "attention_cost": sequence.attention_cost,
        "token_ids": b"".join(token_chunks),
        "pieces": pieces,
    }


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenise and pack ``documents``, returning one row per training sequence.

    Each document is assigned to the shortest tier that fits it; oversized documents are split into
    full-length pieces and a remainder. Each tier uses best-fit packing, fills gaps with whole
    pieces from shorter tiers, then splits pieces to fill any remaining gaps. Every sequence fills
    its ``context`` exactly, except at most one per task, and every step is complete, except at
    most one per task and tier.

    ``token_ids`` are little-endian 32-bit integers, and ``pieces`` maps each token span to its
    source document. Sequence and step ids are unique but not consecutive, and are deterministic
    for the same input files. Null or empty text encodes to just the end token. Every row is packed,
    including duplicates and rows with a null id. Empty input produces no sequences.
    """

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        first_id = TaskContext.get().partitionId() << _TASK_ID_SHIFT
        sequence_ids = count(first_id)
        step_ids = count(first_id)
        rng = random.Random(first_id + config.seed)
        for steps in _plan_stream(batches, vocabulary, config):
            rng.shuffle(steps)
            rows = [
                {
                    "sequence_id": next(sequence_ids),
                    "step_id": step_id,
                    "rank": rank,
                    **_sequence_to_row(sequence),
                }
                for step, step_id in zip(steps, step_ids)
                for rank, sequence in step
            ]
            if rows:
                yield {name: [row[name] for row in rows] for name in rows[0]}

    # Each task can leave one partial sequence, so coalesce partitions until each fills a window.
    # Sorting makes task retries deterministic and mixes up neighbouring documents.
    texts = select_texts(documents)
    text_bytes = texts.select(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    max_partitions = max(
        1, text_bytes // (_TEXT_BYTES_PER_TOKEN * config.window_tokens)
    )
    sorted_texts = (
        repartition_across_cores(texts)
        .coalesce(max_partitions)
        .sortWithinPartitions("digest", "doc_id")
    )
    return map_batches(sorted_texts, pack_partition, _SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``token_ids`` slice and ``ids_crc32`` checksum."""
    token_ids_sql = (
        f"substring(token_ids, {_ID_BYTES} * offset + 1, {_ID_BYTES} * length)"
    )
    return sequences.selectExpr("*", "inline(pieces)").selectExpr(
        *(
            "doc_id",
            "start",
            "length",
            f"crc32({token_ids_sql}) AS ids_crc32",
            "doc_tokens",
        ),
        *(
            "sequence_id",
            "offset",
            "context",
            "step_id",
            "rank",
            f"{token_ids_sql} AS token_ids",
        ),
    )
