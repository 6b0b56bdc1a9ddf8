"""Text tokenization with the ``tokenizers`` library."""

import os
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from eventshare.llm.tasks import lengths_to_offsets, to_list_array, concat_ranges
from eventshare.llm.words import Words

_SLOT_BITS = 21
_REMEMBERED_IDS = 12_000_000
_WORDS_PER_CALL = 128


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and its end-of-document token id.

    Set ``by_word`` only if the tokenizer drops ASCII whitespace and always splits both on it and
    between a letter and a following full stop or comma. Each distinct word can then be encoded once
    and cached, which produces the same ids many times faster.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> Self:
        """Read a tokenizer JSON file on the driver, so that executors do not need the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids followed by ``end_id``. Texts must not be null."""
        encoder = _get_encoder(self.definition)
        if self.by_word:
            words = Words(_separate_punctuation(texts))
            ids, lengths = encoder.encode_words(words)
            offsets = lengths_to_offsets(lengths)[words.bounds]
        else:
            ids, lengths = encoder.encode(texts.to_pylist())
            offsets = lengths_to_offsets(lengths)
        return to_list_array(
            offsets + np.arange(len(offsets)), np.insert(ids, offsets[1:], self.end_id)
        )


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the jobs' word-level BPE from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            "Name the folder of word_bpe_49k.json, or set TOKENIZER_DIR to it"
        )
    return Vocabulary.from_file(
        f"{tokenizer_dir}/word_bpe_49k.json", end_id=1, by_word=True
    )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before each full stop or comma that follows an ASCII letter."""
    contents = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b"".join(contents), np.uint8)
    positions = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    prev_bytes = data[positions - 1] | 0x20
    positions = positions[(prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))]
    offsets = lengths_to_offsets([len(content) for content in contents])
    offsets += np.searchsorted(positions, offsets)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.insert(data, positions, ord(" "))),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(texts), buffers)


class _WordCache:
    """A fixed-size hash table caching the token ids of recent words, keyed by 64-bit word hash.

    Each slot holds the two most recently added words that hash to it. A word's *location* packs the
    offset and length of its token ids in ``_ids`` into one integer.
    """

    def __init__(self, capacity: int) -> None:
        self._slots = np.zeros((1 << _SLOT_BITS, 4), np.int64)
        self._ids = np.empty(capacity, np.int32)
        self._used = 1

    def has_room(self, n_ids: int) -> bool:
        return self._used + n_ids <= len(self._ids)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Return each word's packed location, or 0 on a cache miss."""
        new_hash, new_location, old_hash, old_location = self._slots.take(
            self._slot(hashes), axis=0
        ).T
        return np.where(
            new_hash == hashes, new_location, old_location * (old_hash == hashes)
        )

    def add(
        self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        if not self.has_room(len(ids)):
            self._ids = np.resize(self._ids, self._used + len(ids))
        self._ids[self._used : self._used + len(ids)] = ids
        locations = (self._used + lengths_to_offsets(lengths)[:-1]) << 32 | lengths
        self._used += len(ids)
        slots = self._slot(hashes)
        self._slots[slots] = np.column_stack(
            [hashes, locations, self._slots[slots, :2]]
        )
        return locations

    def read(self, locations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = locations & 0xFFFFFFFF
        return self._ids.take(concat_ranges(locations >> 32, lengths)), lengths

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return hashes & (len(self._slots) - 1)


class _Encoder:
    """Tokenizer wrapper whose encode methods return flattened ids and a token count per input."""

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = _WordCache(_REMEMBERED_IDS)

        vocab = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [id_ for token, id_ in vocab.items() if token.endswith(suffix)]
            ] = True

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return ids, np.fromiter(map(len, encodings), np.int64)

    def encode_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        if not self._memory.has_room(1):
            self._memory = _WordCache(_REMEMBERED_IDS)
        hashes = words.hashes.view(np.int64)
        locations = self._memory.places(hashes)
        misses = np.flatnonzero(locations == 0)
        new_hashes, first, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        spans = zip(
            words.starts[misses[first]].tolist(), words.ends[misses[first]].tolist()
        )
        new_words = [
            words.content[start:end].decode(errors="replace") for start, end in spans
        ]
        locations[misses] = self._learn(new_hashes, new_words)[inverse]
        return self._memory.read(locations)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> np.ndarray:
        locations = np.zeros(len(hashes), np.int64)
        is_alpha = np.fromiter(map(str.isalpha, words), bool)
        for mask, encode in (
            (is_alpha, self._encode_together),
            (~is_alpha, self.encode),
        ):
            indices = np.flatnonzero(mask)
            for start in range(0, len(indices), _WORDS_PER_CALL):
                batch_indices = indices[start : start + _WORDS_PER_CALL]
                encoded = encode([words[index] for index in batch_indices.tolist()])
                locations[batch_indices] = self._memory.add(
                    hashes[batch_indices], *encoded
                )
        return locations

    def _encode_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words as one string, halving the cost, then split the ids by word."""
        ids, _ = self.encode([" ".join(words)])
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) != len(words):
            return self.encode(words)
        return ids, np.diff(ends, prepend=0)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return one encoder per worker process, so that its tasks share the word cache."""
    return _Encoder(definition)
