import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from eventshare.llm.jobs import quality_verdicts
from eventshare.llm.robust_scatter import (
    chi_square_cdf,
    chi_square_quantile,
    fit_scatter,
)
from eventshare.llm.scratch import ScratchDirectory
from tests.llm.support import generate_text, read_rows, split_words, write_documents
from tests.support import assert_rows


def base_counts(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


@pytest.fixture(scope="module")
def verdicts(spark, corpus_dir):
    return quality_verdicts(spark, corpus_dir).collect()


def test_counts_match_reference_implementation(verdicts, corpus):
    assert_rows(
        [row[:7] for row in verdicts], [base_counts(*row[:2]) for row in corpus]
    )
    assert not any(row.kept for row in verdicts if row.base_failed)


def test_outliers_match_low_quality_labels(verdicts, sample_tables):
    labels = dict(read_rows(sample_tables, "labels", "doc_id", "quality"))
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in verdicts if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_fits_model_per_group_with_fallback_for_small_groups(spark, tmp_path):
    def generate_table_text(seed: int) -> str:
        return generate_text(seed, 80).replace(" ", " | ")

    rows = [
        (n, generate_table_text(n) if n < 20 else generate_text(n, 80), "en", "news")
        for n in range(100)
    ]
    rows += [
        (n, generate_text(n, 80) if n < 105 else generate_table_text(n), "en", "tables")
        for n in range(100, 180)
    ]
    rows += [(n, generate_text(n, 80), "en", None) for n in range(200, 500)]
    rows += [
        (500, generate_table_text(1), "en", "rare"),
        (501, generate_text(1, 80), None, "rare"),
    ]
    result = {
        row.doc_id: row
        for row in quality_verdicts(spark, write_documents(tmp_path, rows)).collect()
    }
    assert {n for n, row in result.items() if not row.kept} == {
        *range(20),
        *range(100, 105),
        500,
    }
    models = [result[n].model for n in (0, 200, 500, 501)]
    assert models == ['["en","news"]', '["en",null]', '["en"]', "[]"]


def test_uses_only_fixed_thresholds_when_corpus_is_too_small_to_fit(spark, tmp_path):
    repeated_text = "a b c d e f g h i "
    rows = [(1, generate_text(1, 19)), (2, generate_text(2, 20))]
    rows += [
        (n, f"{repeated_text}{generate_text(n, length)} {repeated_text}")
        for n, length in ((3, 42), (4, 41))
    ]
    result = quality_verdicts(spark, write_documents(tmp_path, rows))
    assert_rows(
        result.select("doc_id", "kept", "distance"),
        [(1, False, None), (2, True, None), (3, True, None), (4, False, None)],
    )


def test_fit_finds_minimum_covariance_determinant_subset(spark):
    rng = np.random.default_rng(0)
    points = np.vstack(
        [rng.normal(0, 9, (12, 2)) @ [[1, 2], [0, 1]], rng.normal(90, 5, (4, 2))]
    )
    consistency_factor = 0.75 / chi_square_cdf(chi_square_quantile(0.75, 2), 4)

    def compute_scatter(subset: tuple) -> np.ndarray:
        return consistency_factor * np.cov(np.array(subset).T, bias=True) + np.eye(2)

    best_subset = min(
        combinations(points, 12),
        key=lambda subset: np.linalg.det(compute_scatter(subset)),
    )
    features_df = spark.createDataFrame(
        [("all", 16, n, point.tolist()) for n, point in enumerate(points)],
        "model string, model_rows long, row_id long, features array<double>",
    )
    with ScratchDirectory(spark) as scratch:
        (estimate,) = fit_scatter(features_df, 2, 0.75, scratch).collect()
    assert estimate.centre == pytest.approx(np.mean(best_subset, axis=0))
    assert estimate.precision == pytest.approx(
        np.linalg.inv(compute_scatter(best_subset)).ravel()
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.5, 2) == pytest.approx(2 * math.log(2))
    assert chi_square_quantile(0.999, 8) == pytest.approx(26.124, abs=1e-3)
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert quality_verdicts(spark, empty_dir).collect() == []
