import hashlib
import random
from collections import Counter

import pytest

from eventshare.llm import suffix_trees
from eventshare.llm.jobs import repeat_removal
from eventshare.llm.suffix_trees import RepeatConfig, remove_repeats
from tests.llm.support import (
    documents,
    replace_random_words,
    generate_text,
    split_words,
    write_documents,
)
from tests.support import assert_rows


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    doc_words = [split_words(text) for _, text, *_ in rows]
    doc_ngrams = [
        [" ".join(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    result = []
    for (doc_id, *_), words, ngrams in zip(rows, doc_words, doc_ngrams):
        starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
        repeated_positions = {
            start + offset for start in starts for offset in range(window)
        }
        cleaned_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in repeated_positions
        )
        result.append(
            (
                doc_id,
                len(words),
                len(repeated_positions),
                hashlib.sha256(cleaned_text.encode()).hexdigest(),
            )
        )
    return result


def test_corpus_repeat_removal_matches_brute_force(spark, corpus, corpus_dir):
    assert_rows(
        repeat_removal(spark, corpus_dir).drop("repeats"), brute_force(corpus, 35)
    )


@pytest.mark.parametrize("window", [1, 7, 13])
def test_two_word_vocabulary_matches_brute_force_with_small_subtrees(
    spark, tmp_path, window
):
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices("ab", k=rng.randrange(3 * window))))
        for n in range(150)
    ]
    rows += [
        (200, "c " * (window + 1)),
        (201, "d " * window),
        (202, "e f " * 3 * window),
    ]
    result = repeat_removal(
        spark, write_documents(tmp_path, rows), RepeatConfig(window, 4)
    )
    assert_rows(result.drop("repeats"), brute_force(rows, window))


def test_frequent_passage_does_not_skew_subtree_sizes(spark, tmp_path, monkeypatch):
    passage = generate_text(1, 60)
    base_text = generate_text(2, 200)
    rows = [
        (n, f"{generate_text(n, 30)} {passage} {generate_text(-n - 500, 30)}")
        for n in range(10, 310)
    ]
    rows += [(n, replace_random_words(base_text, n, n % 3)) for n in range(400, 600)]
    max_subtree_sizes = []

    def partition_spy(*args):
        leaves = partition_spy.original(*args)
        max_subtree_sizes.append(
            leaves.groupBy("subtree").count().agg({"count": "max"}).first()[0]
        )
        return leaves

    partition_spy.original = suffix_trees._partition
    monkeypatch.setattr(suffix_trees, "_partition", partition_spy)
    result = repeat_removal(
        spark, write_documents(tmp_path, rows), RepeatConfig(subtree_leaves=20)
    )
    assert_rows(result.drop("repeats"), brute_force(rows, 35))
    assert max_subtree_sizes[0] <= 2 * 20


def test_preserves_remaining_whitespace_and_reports_maximal_repeats(spark, tmp_path):
    rows = [
        (1, "Start\n\na b c d\tend  here"),
        (2, "a  b\nc x b c d"),
        (3, "A b c"),
        (4, None),
    ]
    assert_rows(
        remove_repeats(documents(spark, tmp_path, rows), RepeatConfig(window=3)),
        [
            (1, "Start\n\n\tend  here", 7, 4, [(1, 5)]),
            (2, " x ", 7, 6, [(0, 3), (4, 7)]),
            (3, "A b c", 3, 0, []),
            (4, "", 0, 0, []),
        ],
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert repeat_removal(spark, empty_dir).collect() == []
