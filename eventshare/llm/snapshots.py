"""Deduplicate logged conversation snapshots, keeping and rendering only the longest.

Chat services log the full history with every request, so a conversation of n turns appears up to n
times. This module uses only built-in SQL functions. Conversations are split into parts of
``part_turns`` turn numbers, so a very long one is not hashed in one task or rendered into one row.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventshare.llm.scratch import ScratchDirectory, materialise_table

_PART_KEY = ["conv_id", "part"]
_HASH_COLUMNS = ("low", "high")
_PREFIX_KEY = ["n_turns", *_HASH_COLUMNS]


@dataclass(frozen=True)
class ChatFormat:
    """Chat template with delimiters before the role, between role and text, and after the text."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"
    part_turns: int = 512


def _extract_turns(conversations: DataFrame, chat_format: ChatFormat) -> DataFrame:
    turn_number = F.col("turn").cast("long")
    turns = conversations.filter("conv_id IS NOT NULL").select(
        "conv_id",
        F.coalesce(F.floor(turn_number / chat_format.part_turns), F.lit(0)).alias(
            "part"
        ),
        turn_number.alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit(chat_format.unknown_role)).alias(
            "role"
        ),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    return turns.withColumn(
        "digest", F.expr("unhex(md5(concat(length(role), ':', role, text)))")
    )


def _compute_prefix_hashes(turns: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return the length, 128-bit hash and ``is_last`` flag of the prefix ending at each turn.

    The hash is a cumulative XOR over hashes of each turn's position and content, so each part can
    be hashed independently and then combined with the hash of the preceding parts.
    """
    parts = scratch.table(
        turns.groupBy(*_PART_KEY).agg(
            F.expr("array_sort(collect_set(struct(turn, digest))).digest AS digests")
        )
    )
    conversation_window = Window.partitionBy("conv_id").orderBy("part")
    part_offsets = parts.selectExpr(*_PART_KEY, "size(digests) AS size").select(
        *_PART_KEY,
        (F.row_number().over(conversation_window) - 1).cast("long").alias("part_index"),
        (F.sum("size").over(conversation_window) - F.col("size")).alias("turns_before"),
        F.sum("size").over(Window.partitionBy("conv_id")).alias("total"),
    )
    indexed_turns = (
        parts.join(part_offsets, _PART_KEY)
        .selectExpr("*", "posexplode(digests) AS (place, digest)")
        .withColumn("n_turns", F.expr("turns_before + place + 1"))
    )
    part_window = Window.partitionBy(*_PART_KEY).orderBy("n_turns")
    running_hashes = [
        F.bit_xor(F.xxhash64(F.lit(name), "n_turns", "digest"))
        .over(part_window)
        .alias(name)
        for name in _HASH_COLUMNS
    ]
    is_last = F.expr("n_turns = total AS is_last")
    local_prefixes = scratch.table(
        indexed_turns.select(
            *_PART_KEY, "part_index", "n_turns", is_last, *running_hashes
        )
    )

    part_hashes = local_prefixes.groupBy(*_PART_KEY).agg(
        *(F.max_by(name, "n_turns").alias(name) for name in _HASH_COLUMNS)
    )
    preceding_hashes = part_hashes.select(
        *_PART_KEY,
        *(
            F.bit_xor(name)
            .over(conversation_window)
            .bitwiseXOR(F.col(name))
            .alias(f"{name}_before")
            for name in _HASH_COLUMNS
        ),
    )
    combined_hashes = (f"{name} ^ {name}_before AS {name}" for name in _HASH_COLUMNS)
    return local_prefixes.join(preceding_hashes, _PART_KEY).selectExpr(
        *_PART_KEY, "part_index", "is_last", "n_turns", *combined_hashes
    )


def _find_maximal_parts(prefixes: DataFrame) -> DataFrame:
    """Return the parts of deduplicated conversations that are not a prefix of a longer one."""
    deduplicated = (
        prefixes.filter("is_last")
        .groupBy(*_PREFIX_KEY)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    )
    proper_prefixes = prefixes.filter("NOT is_last").select(*_PREFIX_KEY).distinct()
    maximal = deduplicated.join(proper_prefixes, _PREFIX_KEY, "left_anti").drop(
        *_HASH_COLUMNS
    )
    return prefixes.select(*_PART_KEY, "part_index").distinct().join(maximal, "conv_id")


def _render_conversations(turns: DataFrame, chat_format: ChatFormat) -> DataFrame:
    sorted_turns = F.array_sort(
        F.collect_set(F.struct("turn", "digest", "role", "text"))
    )
    rendered_turns = F.transform(
        sorted_turns,
        lambda turn: F.struct(
            F.concat(
                F.lit(chat_format.opening), turn.role, F.lit(chat_format.after_role)
            ).alias("head"),
            F.concat(turn.text, F.lit(chat_format.closing)).alias("body"),
            (turn.role == chat_format.trained_role).alias("is_trained"),
        ),
    )
    trained_spans_sql = """
        aggregate(
            pieces,
            named_struct('end', 0L, 'spans', array()::array<struct<start: long, end: long>>),
            (done, piece) -> named_struct(
                'end', done.end + length(piece.head) + length(piece.body),
                'spans', if(NOT piece.is_trained, done.spans, array_append(done.spans, named_struct(
                    'start', done.end + length(piece.head),
                    'end', done.end + length(piece.head) + length(piece.body))))),
            done -> done.spans
        ) AS trained_spans
    """
    text_sql = "array_join(transform(pieces, piece -> concat(piece.head, piece.body)), '') AS text"
    return (
        turns.groupBy(*_PART_KEY, "part_index", "n_turns", "n_copies")
        .agg(rendered_turns.alias("pieces"))
        .selectExpr(
            "conv_id",
            "part_index AS part",
            "n_turns",
            "n_copies",
            text_sql,
            trained_spans_sql,
        )
    )


def deduplicate_snapshots(
    conversations: DataFrame, chat_format: ChatFormat = ChatFormat()
) -> DataFrame:
    """Drop conversations that are duplicates or a prefix of a longer one, and render the rest.

    Returns one row per conversation and ``part``, with its ``text`` and the ``trained_spans`` (in
    code points) that contribute to the loss. ``n_turns`` covers the whole conversation. Among exact
    duplicates, the smallest ``conv_id`` is kept and ``n_copies`` holds their count.

    Conversations are compared by turn order, regardless of the actual turn numbers. Duplicate rows
    count once, ties on turn number are broken by digest, and a null turn number sorts just before
    0. Null text is treated as empty and a null role defaults to ``unknown_role``. Rows with a null
    ``conv_id`` are dropped. Empty input produces no rows. Other columns are ignored.
    """
    turns = _extract_turns(conversations, chat_format)
    with ScratchDirectory(conversations.sparkSession) as scratch:
        maximal_parts = materialise_table(
            _find_maximal_parts(scratch.table(_compute_prefix_hashes(turns, scratch)))
        )
    return _render_conversations(turns.join(maximal_parts, _PART_KEY), chat_format)
