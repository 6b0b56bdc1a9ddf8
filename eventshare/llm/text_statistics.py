"""Document-level structural counts and the features derived from them."""

import numpy as np

from eventshare.llm.tasks import is_run_start
from eventshare.llm.words import Words, mix

REPEAT_WINDOW = 8

# Byte values included in each character count. Code points are counted by their leading byte.
_BYTE_CLASSES = {
    "word_chars": set(range(256)) - set(b" \t\n\v\f\r") - set(range(0x80, 0xC0)),
    "n_symbols": set(b"#*$%&|<>"),
    "n_capitals": set(range(ord("A"), ord("Z") + 1)),
    "n_digits": set(b"0123456789"),
    "n_exclamations": set(b"!?"),
}
_CLASS_MATRIX = np.array(
    [
        [byte in byte_class for byte_class in _BYTE_CLASSES.values()]
        for byte in range(256)
    ]
)

COUNT_COLUMNS = (
    "n_words",
    *_BYTE_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echoes",
)

# (numerator, denominator, typical spread of the arcsine-transformed ratio in clean prose)
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.04),
    ("n_capitals", "word_chars", 0.12),
    ("n_digits", "word_chars", 0.2),
    ("n_exclamations", "word_chars", 0.05),
    ("n_dup_lines", "n_lines", 0.3),
    ("n_repeat_words", "n_words", 0.25),
    ("n_echoes", "n_words", 0.1),
)
_LOG_WORD_LENGTH_SPREAD = 0.2

N_FEATURES = len(_RATIO_FEATURES) + 1


def _repeated_window_mask(words: Words) -> np.ndarray:
    windows = words.window_starts(REPEAT_WINDOW)
    keys = words.fingerprints(windows, REPEAT_WINDOW) + mix(words.owners[windows])
    order = np.argsort(keys)
    is_first = is_run_start(keys[order])
    repeat_starts = windows[order[~(is_first & np.roll(is_first, -1))]]
    return words.covered(repeat_starts, repeat_starts + REPEAT_WINDOW)


def count_structure(words: Words) -> dict[str, np.ndarray]:
    """Compute the ``COUNT_COLUMNS`` for each text.

    Lines are split on line feeds, ignoring blank ones. ``n_dup_lines`` counts duplicates of an
    earlier line, ``n_repeat_words`` counts words in an eight-word window that occurs at least twice
    in the text, and ``n_echoes`` counts words identical to the preceding word.
    """
    histograms = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        for text in words.texts
    ]
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in words.texts
    ]
    return {
        "n_words": words.counts,
        **dict(zip(_BYTE_CLASSES, (np.array(histograms) @ _CLASS_MATRIX).T)),
        "n_lines": np.array([len(lines) for lines in lines_per_text]),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        "n_repeat_words": words.count_per_text(_repeated_window_mask(words)),
        "n_echoes": words.count_per_text(
            ~(is_run_start(words.hashes) | is_run_start(words.owners))
        ),
    }


def compute_structure_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Return one row per text: log mean word length and the arcsine square root of each ratio.

    Both transforms stabilise the variance. Each column is divided by its typical spread, so one
    unit corresponds to ordinary noise.
    """
    mean_word_length = np.maximum(counts["word_chars"], 1) / np.maximum(
        counts["n_words"], 1
    )
    ratio_features = (
        np.arcsin(np.sqrt(counts[numerator] / np.maximum(counts[denominator], 1)))
        / spread
        for numerator, denominator, spread in _RATIO_FEATURES
    )
    return np.column_stack(
        [np.log(mean_word_length) / _LOG_WORD_LENGTH_SPREAD, *ratio_features]
    )
