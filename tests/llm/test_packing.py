import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventshare.llm.jobs import packed_pieces
from eventshare.llm.packing import PackingConfig, pack_documents
from tests.llm.support import documents, generate_text, read_rows


@pytest.fixture(scope="module")
def sequences(spark, corpus_dir, vocabulary):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    return pack_documents(
        docs, vocabulary, PackingConfig(ranks=4, window_tokens=400_000)
    ).collect()


def count_tasks(sequences) -> int:
    return len({row.sequence_id >> 33 for row in sequences})


def test_every_token_is_packed_exactly_once(sequences, corpus, ids_of):
    packed_tokens = Counter()
    for row in sequences:
        token_ids = np.frombuffer(row.token_ids, "<u4").tolist()
        offset = 0
        for piece in row.pieces:
            assert piece.offset == offset and piece.length > 0
            indexed_tokens = enumerate(
                token_ids[offset : offset + piece.length], piece.start
            )
            packed_tokens.update(
                (piece.doc_id, piece.doc_tokens, *entry) for entry in indexed_tokens
            )
            offset += piece.length
        assert offset == len(token_ids) == row.n_tokens <= row.context
    assert packed_tokens == Counter(
        (doc_id, len(ids_of(text)), *entry)
        for doc_id, text, *_ in corpus
        for entry in enumerate(ids_of(text))
    )


def test_sequences_are_full_with_low_document_fragmentation(sequences, corpus, ids_of):
    assert sum(row.n_tokens < row.context for row in sequences) <= count_tasks(
        sequences
    )
    min_pieces = sum(-(-len(ids_of(text)) // 2048) for _, text, *_ in corpus)
    unsplit_ids = {
        p.doc_id for row in sequences for p in row.pieces if p.length == p.doc_tokens
    }
    assert len(unsplit_ids) > 0.9 * sum(
        len(ids_of(text)) <= 2048 for _, text, *_ in corpus
    )
    assert sum(len(row.pieces) for row in sequences) < 1.4 * min_pieces


def test_all_tiers_are_used_and_longest_tier_includes_short_documents(sequences):
    assert {row.context for row in sequences} == {512, 1024, 2048}
    doc_lengths = [
        p.doc_tokens for row in sequences if row.context == 2048 for p in row.pieces
    ]
    assert min(doc_lengths) < 512


def test_each_step_balances_tokens_and_attention_cost_across_ranks(sequences):
    steps = defaultdict(list)
    for row in sequences:
        steps[row.step_id].append(row)
    assert all(len({row.context for row in step}) == 1 for step in steps.values())
    full_steps = [
        step for step in steps.values() if sum(row.context for row in step) == 4 * 2048
    ]
    assert len(steps) - len(full_steps) <= 3 * count_tasks(sequences)
    max_cost_sum = mean_cost_sum = 0
    for step in full_steps:
        ranks = [row.rank for row in step]
        assert np.bincount(ranks, [row.context for row in step]).tolist() == [2048] * 4
        costs = np.bincount(ranks, [row.attention_cost for row in step])
        max_cost_sum = max_cost_sum + costs.max()
        mean_cost_sum = mean_cost_sum + costs.mean()
    assert max_cost_sum < 1.05 * mean_cost_sum


def test_piece_checksums_match_token_ids(spark, sample_tables, ids_of):
    texts = dict(read_rows(sample_tables, "documents", "doc_id", "text"))
    pieces = packed_pieces(spark, sample_tables).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(ids_of(t)) for t in texts.values()
    )
    for piece in pieces:
        token_ids = ids_of(texts[piece.doc_id])[
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(token_ids, "<u4"))


def test_multi_task_packing_is_deterministic_with_unique_sequence_ids(
    spark, tmp_path, vocabulary
):
    docs = documents(
        spark, tmp_path, [(n % 1500, generate_text(n % 1500, 12)) for n in range(4000)]
    )
    packed_df = pack_documents(
        docs, vocabulary, PackingConfig(tiers=(16, 64), window_tokens=500)
    )
    rows = packed_df.collect()
    assert count_tasks(rows) > 1 and len({row.sequence_id for row in rows}) == len(rows)
    assert rows == packed_df.collect()


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert packed_pieces(spark, empty_dir).collect() == []


@pytest.mark.parametrize("tiers", [(), (0, 8), (8, 8), (8, 12), (16, 8)])
def test_rejects_invalid_tiers(tiers):
    with pytest.raises(ValueError):
        PackingConfig(tiers=tiers)
