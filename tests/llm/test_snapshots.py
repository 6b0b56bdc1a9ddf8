import random
from collections import defaultdict

import pytest

from eventshare.llm.jobs import maximal_conversations
from eventshare.llm.snapshots import ChatFormat, deduplicate_snapshots
from tests.llm.support import read_rows
from tests.support import assert_rows

# All conversations in this file are synthetic test data.
SCHEMA = "conv_id long, turn long, role string, text string"
PLAIN_FORMAT = ChatFormat(opening="<", after_role=">", closing=";")


def brute_force(rows: list[tuple]) -> list[tuple]:
    turns_by_id = defaultdict(list)
    ids_by_turns = defaultdict(list)
    for conv_id, _, role, text in sorted(set(rows)):
        turns_by_id[conv_id].append(f"<|im_start|>{role}\n{text}<|im_end|>\n")
    for conv_id, turns in turns_by_id.items():
        ids_by_turns[tuple(turns)].append(conv_id)
    proper_prefixes = {
        turns[:length] for turns in ids_by_turns for length in range(len(turns))
    }
    maximal = {
        turns: ids
        for turns, ids in ids_by_turns.items()
        if turns not in proper_prefixes
    }
    return [
        (min(ids), len(turns), len(ids), "".join(turns))
        for turns, ids in maximal.items()
    ]


def concat_parts(parts_df) -> list[tuple]:
    texts = defaultdict(str)
    for row in parts_df.orderBy("part").collect():
        texts[row.conv_id, row.n_turns, row.n_copies] += row.text
    return [(*key, text) for key, text in texts.items()]


def test_sample_conversations_match_brute_force(spark, sample_tables):
    rows = read_rows(sample_tables, "conversations", "conv_id", "turn", "role", "text")
    assert_rows(
        concat_parts(maximal_conversations(spark, sample_tables)), brute_force(rows)
    )


@pytest.mark.parametrize("part_turns", [3, 512])
def test_snapshots_and_branches_match_brute_force_with_arbitrary_turn_numbers(
    spark, part_turns
):
    rng = random.Random(part_turns)
    rows = [
        (
            conv_id,
            turn,
            ("user", "assistant")[position % 2],
            rng.choices("ab", [6, 1])[0],
        )
        for conv_id in range(300)
        for position, turn in enumerate(
            sorted(rng.sample(range(-5, 20), rng.randint(1, 9)))
        )
    ]
    turns_df = spark.createDataFrame(rows + rows[::5], SCHEMA)
    assert_rows(
        concat_parts(
            deduplicate_snapshots(turns_df, ChatFormat(part_turns=part_turns))
        ),
        brute_force(rows),
    )


def test_handles_nulls_long_texts_and_tied_turn_numbers(spark):
    long_text = "é" * 300_000
    rows = [
        (1, 0, None, None),
        (1, None, "assistant", "head"),
        (None, 0, "user", "stray"),
    ]
    rows += [
        (2, 0, "user", long_text),
        (2, 1, "assistant", "😀"),
        (3, 0, "use", "r" + long_text),
    ]
    rows += [
        (4, 0, "user", "x"),
        (4, 0, "user", "y"),
        (5, 7, "user", "y"),
        (5, 7, "user", "x"),
    ]
    turns_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS digest"
    )
    result = deduplicate_snapshots(turns_df, PLAIN_FORMAT).collect()
    (tied_row,) = (row for row in result if row.conv_id >= 4)
    assert tied_row[:4] == (4, 0, 2, 2) and sorted(tied_row.text.split(";")) == [
        "",
        "<user>x",
        "<user>y",
    ]
    assert_rows(
        [row for row in result if row is not tied_row],
        [
            (1, 0, 2, 1, "<assistant>head;<unknown>;", [(11, 16)]),
            (2, 0, 2, 1, f"<user>{long_text};<assistant>😀;", [(300_018, 300_020)]),
            (3, 0, 1, 1, f"<use>r{long_text};", []),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_snapshots(spark.createDataFrame([], SCHEMA)).collect() == []
