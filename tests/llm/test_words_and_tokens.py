import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventshare.llm import tokens
from eventshare.llm.tasks import split_text_blocks
from eventshare.llm.words import Words
from tests.llm.support import generate_text, split_words

EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\x0c\r\x00\x1c\x85\xa0.,'!aAsZ1éΣİ́क़漢😀",
    "<|endoftext|>",
    "abcdefgh",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
    min_size=1,
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(texts):
    words = Words(pa.array(texts))
    decoded_words = [
        words.content[start:end].decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert decoded_words == [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes.tolist()
    assert (
        len(set(zip(decoded_words, hashes)))
        == len(set(decoded_words))
        == len(set(hashes))
    )


def test_fingerprint_depends_on_words_and_order_but_not_position():
    words = Words(pa.array(["a b c b a"]))
    shifted_words = Words(pa.array(["x", "y  a\nb\tc"]))
    forward_hash, reverse_hash = words.fingerprints(np.array([0, 2]), 3)
    assert (
        forward_hash == shifted_words.fingerprints(np.array([2]), 3)[0] != reverse_hash
    )


def test_blocks_preserve_all_rows_and_stay_near_target_size():
    texts = ["x" * size for size in (3, 4, 50, 0, 2, 9, 9)]
    blocks = list(split_text_blocks([pa.record_batch({"text": texts})], block_bytes=10))
    assert [text for block in blocks for text in block["text"].to_pylist()] == texts
    assert all(len("".join(block["text"].to_pylist()[:-1])) < 10 for block in blocks)


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, ids_of, texts):
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        ids_of(text) for text in texts
    ]


def test_token_ids_are_correct_after_word_cache_overflow(
    vocabulary, ids_of, monkeypatch
):
    monkeypatch.setattr(tokens, "_SLOT_BITS", 3)
    monkeypatch.setattr(tokens, "_REMEMBERED_IDS", 700)
    small_cache_vocabulary = tokens.Vocabulary(
        vocabulary.definition + " ", end_id=1, by_word=True
    )
    for text in (generate_text(seed % 4, 100) for seed in range(12)):
        assert small_cache_vocabulary.encode(pa.array([text])).to_pylist() == [
            ids_of(text)
        ]


def test_whitespace_preserving_tokenizer_round_trips_full_texts():
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    texts = ["two  spaces.\n", "", generate_text(1, 30)]
    encoded = tokens.Vocabulary.from_file(path, end_id=50256).encode(pa.array(texts))
    ids_without_eos = [ids[:-1] for ids in encoded.to_pylist()]
    assert Tokenizer.from_file(path).decode_batch(ids_without_eos) == texts


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        tokens.load_word_vocabulary()
