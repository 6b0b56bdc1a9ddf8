"""Flat array representation of the words in a block of texts, split on ASCII whitespace only."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from eventshare.llm.tasks import lengths_to_offsets, concat_ranges

_LANE_BYTES = 8
_HASH_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class Words:
    """Words indexed across a block of texts; text ``i`` has words ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are the words' byte offsets in ``content``, the concatenated texts, and
    ``text_starts`` holds the offset of each text. ``fold_case`` lowercases ASCII letters.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False) -> None:
        self.texts: list[bytes] = texts.cast(pa.large_binary()).to_pylist()
        content = b" ".join([*self.texts, b" " * _LANE_BYTES])
        self.content = content.lower() if fold_case else content
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in self.texts])

        data = np.frombuffer(self.content, np.uint8)
        is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        self._edges = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across blocks."""
        lane_counts = (self.ends - self.starts + _LANE_BYTES - 1) // _LANE_BYTES
        offsets = concat_ranges(np.zeros_like(lane_counts), lane_counts) * _LANE_BYTES
        lane_starts = np.repeat(self.starts, lane_counts) + offsets
        lane_lengths = np.minimum(
            np.repeat(self.ends, lane_counts) - lane_starts, _LANE_BYTES
        )
        n_positions = len(self.content) - _LANE_BYTES + 1
        lanes = np.ndarray(n_positions, "<u8", self.content, strides=1)[lane_starts]
        lanes <<= (8 * (_LANE_BYTES - lane_lengths)).view(np.uint64)
        lane_hashes = mix(mix(lanes) + (offsets + lane_lengths).view(np.uint64))
        return np.diff(
            np.cumsum(lane_hashes)[lengths_to_offsets(lane_counts)[1:] - 1],
            prepend=np.uint64(0),
        )

    def symbols(self) -> np.ndarray:
        """Dictionary-encode the words as collision-free ids from 1, valid only within this block."""
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self.content)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(self) - 1, buffers
        )
        words = words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
        return words.dictionary_encode().indices.to_numpy() + 1

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every sliding window of ``size`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def fingerprints(self, starts: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Return a 64-bit rolling hash of the ``size`` words at each start, stable across blocks."""
        prefix_sums, inverse_powers = self._rolling
        return mix(
            (prefix_sums[starts + size] - prefix_sums[starts]) * inverse_powers[starts]
        )

    def count_per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(lengths_to_offsets(mask)[self.bounds])

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the words inside any of the index ranges ``[start, end)``."""
        size = len(self) + 1
        deltas = np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        return np.cumsum(deltas[:-1]) > 0

    @cached_property
    def _rolling(self) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes * _powers(_HASH_BASE, len(self)), out=prefix_sums[1:])
        return prefix_sums, _powers(pow(_HASH_BASE, -1, 1 << 64), len(self))
