import random
from collections import Counter, defaultdict

import pytest

from eventshare.llm import jaccard_join
from eventshare.llm.jaccard_join import SimilarityConfig, choose_prefix_boundary
from eventshare.llm.jobs import near_duplicates
from tests.llm.support import replace_random_words, generate_text, write_documents
from tests.support import assert_rows


def brute_force(rows: list[tuple], rule: SimilarityConfig) -> list[tuple]:
    shingle_sets = []
    for _, text, *_ in rows:
        words, size = (text or "").encode().lower().split(), rule.shingle_words
        starts = range(max(len(words) - size + 1, min(len(words), 1)))
        shingle_sets.append(
            {b" ".join(words[start : start + size]) for start in starts}
        )
    components = [{i} for i in range(len(rows))]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for j, overlap in Counter(
            k for shingle in shingles for k in inverted_index[shingle]
        ).items():
            union_size = len(shingles) + len(shingle_sets[j]) - overlap
            if 100 * overlap >= rule.percent * union_size and j not in components[i]:
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
        for shingle in shingles:
            inverted_index[shingle].append(i)
    return [
        (
            row[0],
            len(shingles),
            min({rows[member][0] for member in component} - {None}, default=None),
        )
        for row, shingles, component in zip(rows, shingle_sets, components)
    ]


def assert_matches_brute_force(
    spark, data_dir: str, rows: list[tuple], rule: SimilarityConfig
) -> None:
    result = near_duplicates(spark, data_dir, rule).drop("is_representative")
    assert_rows(result, brute_force(rows, rule))


def test_corpus_components_match_brute_force(spark, corpus, corpus_dir):
    assert_matches_brute_force(spark, corpus_dir, corpus, SimilarityConfig())


@pytest.mark.parametrize(
    "rule",
    [
        SimilarityConfig(1, 80, boundary=0),
        SimilarityConfig(1, 60, boundary=4),
        SimilarityConfig(2, 50, 99),
    ],
)
def test_small_overlapping_sets_match_brute_force_at_any_boundary(
    spark, tmp_path, rule
):
    rng = random.Random(rule.percent)
    rows = []
    for topic in range(120):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randint(1, 14))]
        for variant in range(5):
            sampled_words = [word for word in words if rng.random() < 0.85]
            rows.append((5 * topic + variant, " ".join(sampled_words)))
    assert_matches_brute_force(spark, write_documents(tmp_path, rows), rows, rule)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark, tmp_path):
    words = [f"w{n}" for n in range(200)]
    chain_rows = [
        (20 - step, " ".join(words[10 * step : 10 * step + 94])) for step in range(10)
    ]
    threshold_rows = [
        (1, "a b c d e f g h"),
        (2, "A B C D E F G H i"),
        (3, "a b c d e f g x"),
    ]
    short_rows = [(4, "É b"), (5, "é b"), (6, "é\nB"), (7, ""), (8, "")]
    result = near_duplicates(
        spark, write_documents(tmp_path, chain_rows + threshold_rows + short_rows)
    ).collect()
    components = {row.doc_id: row.component_id for row in result}
    assert [components[doc_id] for doc_id in range(1, 9)] == [1, 1, 3, 4, 5, 5, 7, 8]
    assert {components[doc_id] for doc_id, _ in chain_rows} == {11}
    assert all(
        row.is_representative == (row.doc_id == row.component_id) for row in result
    )


def test_comparison_count_is_linear_for_large_near_duplicate_clusters(
    spark, tmp_path, monkeypatch
):
    rows = [(n, replace_random_words(generate_text(1, 200), n, 1)) for n in range(600)]
    rows += [
        (n, replace_random_words(generate_text(2, 200), n, 0 if n == 999 else 4))
        for n in range(700, 1000)
    ]
    pair_counts = []

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return verify_spy.original(pairs, *args)

    verify_spy.original = jaccard_join._verified
    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    result = near_duplicates(spark, write_documents(tmp_path, rows)).collect()
    assert Counter(row.component_id for row in result) == {0: 600, 700: 300}
    assert sum(pair_counts) < 5 * len(rows)


def test_prefix_boundary_balances_subset_and_scan_costs(spark):
    rows = [
        ([0] * 2, 100),
        ([0] * 3, 20),
        ([0] * 4, 90),
        ([0] * 9, 10),
        ([0] * 500, 10**9),
    ]
    assert (
        choose_prefix_boundary(
            spark.createDataFrame(rows, "prefix array<long>, scan_cost long")
        )
        == 4
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert near_duplicates(spark, empty_dir).collect() == []
