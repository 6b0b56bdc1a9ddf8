import zlib
from itertools import combinations

import numpy as np
import pytest

from eventshare.llm.factorisation import (
    FactorisationMachineConfig,
    QualityModel,
    SparseRows,
    predict_probabilities,
)
from eventshare.llm.jobs import quality_scores
from tests.llm.support import documents, make_edge_case_rows, generate_text, read_rows

LABEL_SCHEMA = "doc_id long, label int"


def test_linear_time_scoring_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, 0.5, (20, 4))
    values = rng.normal(0, 1, 9)
    indices = rng.permutation(20)[:9]
    offsets = np.array([0, 1, 9])
    logits = []
    for start, end in zip(offsets, offsets[1:]):
        terms = [
            parameters[index] * value
            for index, value in zip(indices[start:end], values[start:end])
        ]
        logits.append(
            sum(t[0] for t in terms)
            + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        )
    expected = 1 / (1 + np.exp(-np.array(logits)))
    assert predict_probabilities(
        parameters, SparseRows(offsets, indices, values)
    ) == pytest.approx(expected)


@pytest.fixture(scope="module")
def scores(spark, sample_tables):
    return quality_scores(spark, sample_tables).collect()


def test_held_out_recall_is_high_for_both_classes(scores, sample_tables):
    labels = dict(read_rows(sample_tables, "labels", "doc_id", "quality"))
    assert len(scores) == len(read_rows(sample_tables, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scores
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scores)
    for label in (0, 1):
        held_out_rows = [
            row for row in scores if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_scores_ignore_held_out_labels_language_and_source(
    spark, scores, sample_tables, tmp_path
):
    flip_expr = "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    labels = spark.read.parquet(f"{sample_tables}/labels.parquet").selectExpr(
        "doc_id", flip_expr
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{sample_tables}/documents.parquet").drop(
        "lang", "source"
    )
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(quality_scores(spark, str(tmp_path)).collect()) == sorted(scores)


def test_sharded_training_learns_feature_interaction(spark, tmp_path):
    words, langs = ("ja", "yes"), ("de", "en")
    rows = [
        (n, f"{words[n % 2]} {generate_text(n, 3)}", langs[n // 2 % 2], "web")
        for n in range(800)
    ]
    true_labels = {n: int(n % 2 == n // 2 % 2) for n in range(800)}
    docs = documents(spark, tmp_path, rows)
    labels = spark.createDataFrame(true_labels.items(), LABEL_SCHEMA)
    config = FactorisationMachineConfig(
        metadata=("lang",), most_examples=500, shard_examples=200
    )
    model = QualityModel.fit(docs, labels.filter("doc_id < 600"), config)
    held_out_rows = model.score(docs.filter("doc_id >= 600")).collect()
    assert (
        np.mean([round(row.score) == true_labels[row.doc_id] for row in held_out_rows])
        > 0.95
    )


def test_scores_every_row_with_edge_case_documents_and_labels(spark, tmp_path):
    docs = documents(spark, tmp_path, make_edge_case_rows())
    labels = [
        (9001, 0),
        (9004, None),
        (None, 1),
        (9007, 1),
        (9007, 1),
        (2**62, 0),
        (2**62, 1),
        (5, 1),
    ]
    config = FactorisationMachineConfig(metadata=("lang",), rounds=1, steps=8)
    model = QualityModel.fit(docs, spark.createDataFrame(labels, LABEL_SCHEMA), config)
    rows = model.score(docs).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert dict(rows)[9001] == dict(rows)[9002] < dict(rows)[9007]


def test_score_is_one_half_for_empty_training_set(spark, tmp_path):
    docs = documents(spark, tmp_path, [(1, "some text")])
    model = QualityModel.fit(docs.limit(0), spark.createDataFrame([], LABEL_SCHEMA))
    assert model.score(docs).collect() == [(1, 0.5)]
    assert model.score(docs.limit(0)).collect() == []
