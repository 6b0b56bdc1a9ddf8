from collections import Counter, defaultdict

import numpy as np
import pytest

from eventshare.llm.jobs import source_mix
from eventshare.llm.mixing import (
    MixtureConfig,
    choose_exponent,
    select_sampled_documents,
    mix_sources,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    write_documents,
)
from tests.support import assert_rows, configured

SIZES = {"web": 1_500, "books": 300, "code": 150, None: 50}
ROWS = [
    (n, generate_text(n, 10 + n % 20), "en", source)
    for n, source in enumerate(
        source for source, size in SIZES.items() for _ in range(size)
    )
]
MIXTURE = MixtureConfig(entropy=0.85, block_tokens=300)
SHARES = np.array([0.9, 0.09, 0.01])
ONE_EACH = np.ones(3)


def test_exponent_meets_target_entropy_when_max_epochs_allows():
    weights = SHARES ** choose_exponent(
        SHARES, ONE_EACH, MixtureConfig(entropy=0.8, max_epochs=100)
    )
    weights /= weights.sum()
    assert -(weights @ np.log(weights)) == pytest.approx(0.8 * np.log(3))


def test_max_epochs_overrides_target_entropy():
    weights = SHARES ** choose_exponent(
        SHARES, ONE_EACH, MixtureConfig(entropy=1, budget=0.5, max_epochs=2)
    )
    assert 0.5 * weights[2] / weights.sum() / SHARES[2] == pytest.approx(2)


def test_exponent_is_one_when_target_entropy_is_already_met():
    assert choose_exponent(SHARES, ONE_EACH, MixtureConfig(entropy=0.1)) == 1
    assert choose_exponent(np.ones(1), np.ones(1), MixtureConfig()) == 1


@pytest.fixture(scope="module")
def draws(spark, tmp_path_factory):
    data_dir = write_documents(tmp_path_factory.mktemp("mix"), ROWS)
    return source_mix(spark, data_dir, MIXTURE).collect()


def test_each_source_fills_its_budget_with_full_epochs_then_a_partial_epoch(
    draws, ids_of
):
    token_counts = Counter()
    samples_by_source = defaultdict(list)
    for _, text, _, source in ROWS:
        token_counts[source] += len(ids_of(text))
    for sample in sorted(draws, key=lambda sample: sample.source_offset):
        samples_by_source[sample.source].append(sample)
    normaliser = sum(total ** draws[0].exponent for total in token_counts.values())
    assert 0 < draws[0].exponent < 1 and set(samples_by_source) == set(SIZES)
    for source, samples in samples_by_source.items():
        assert samples[0].weight == pytest.approx(
            token_counts[source] ** samples[0].exponent / normaliser
        )
        assert samples[0].budget == pytest.approx(
            samples[0].weight * token_counts.total(), abs=1
        )
        end_offsets = np.cumsum(
            [len(ids_of(ROWS[sample.doc_id][1])) for sample in samples]
        ).tolist()
        assert [sample.source_offset for sample in samples] == [0, *end_offsets[:-1]]
        assert (
            abs(end_offsets[-1] - samples[0].budget)
            <= max(sample.n_tokens for sample in draws) / 2
        )
        assert len({(sample.epoch, sample.doc_id) for sample in samples}) == len(
            samples
        )
        assert [sample.epoch for sample in samples] == [
            n // SIZES[source] for n in range(len(samples))
        ]
    first_order, second_order = (
        [s.block for s in samples_by_source[None] if s.epoch == epoch]
        for epoch in (0, 1)
    )
    assert first_order != second_order and sorted(first_order) == sorted(second_order)


def test_each_quarter_of_stream_matches_target_weights(draws):
    for quarter in range(4):
        token_counts = Counter()
        for sample in draws:
            if int(4 * sample.progress) == quarter:
                token_counts[sample.weight] += sample.n_tokens
        assert all(
            abs(n / token_counts.total() - weight) < 0.02
            for weight, n in token_counts.items()
        )


def test_sampling_is_independent_of_file_layout_and_partitioning(
    spark, draws, tmp_path
):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rerun_df = source_mix(
            spark, write_documents(tmp_path, ROWS[::-1], files=1), MIXTURE
        )
    assert_rows(rerun_df, draws)


def test_two_epochs_return_every_edge_case_row_twice(spark, tmp_path, vocabulary):
    docs = documents(spark, tmp_path, make_edge_case_rows())
    mixed_df = select_sampled_documents(
        docs, mix_sources(docs, vocabulary, MixtureConfig(entropy=0, budget=2))
    )
    assert mixed_df.columns == docs.columns
    assert_rows(mixed_df, 2 * docs.collect())


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert source_mix(spark, empty_dir).collect() == []


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError, match="max_epochs"):
        MixtureConfig(budget=5)
