import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.orc as orc
import pytest
from pyspark.errors import AnalysisException

from eventshare.llm.jobs import stored_tokens
from eventshare.llm.token_store import StripeLayout, TokenStore
from tests.llm.support import documents, generate_text
from tests.support import configured

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_token_ids_round_trip_in_doc_id_order(
    spark, corpus, corpus_dir, ids_of, tmp_path
):
    with configured(spark, NO_COALESCE_CONF):
        rows = (
            stored_tokens(spark, corpus_dir, output=str(tmp_path))
            .orderBy("start")
            .collect()
        )
    assert Counter(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in rows
    ) == Counter(
        (doc_id, len(ids_of(text)), zlib.crc32(np.array(ids_of(text), "<u4")))
        for doc_id, text, *_ in corpus
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]

    files = sorted((tmp_path / "tokens").glob("*.orc"))
    assert len(files) > 1
    assert [
        id_ for file in files for id_ in orc.read_table(file)["doc_id"].to_pylist()
    ] == doc_ids


@pytest.fixture(scope="module")
def striped(spark, tmp_path_factory, vocabulary):
    data_dir = tmp_path_factory.mktemp("striped")
    store = TokenStore(spark, str(data_dir / "store"))
    docs = documents(
        spark, data_dir, [(2 * n, generate_text(n, 25)) for n in range(8_000)]
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        store.write(docs, vocabulary, StripeLayout(stripe_bytes=64 << 10))
    return store


def count_scanned_rows(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_stripes_of_single_file_are_read_by_multiple_tasks(spark, striped):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        assert len(spark.read.orc(striped.tokens_path).inputFiles()) == 1
        assert striped.read().selectExpr("spark_partition_id()").distinct().count() > 2


def test_lookup_skips_rows_by_index_and_bloom_filter(spark, striped, ids_of):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert striped.lookup([5_000]).first().token_ids == ids_of(
            generate_text(2_500, 25)
        )
        assert count_scanned_rows(striped.lookup([5_000])) <= 1_000
        # This absent odd id is within a row group's min/max, so only the Bloom filter rules it out.
        assert count_scanned_rows(striped.lookup([5_001])) == 0


def test_write_fails_if_store_already_exists(spark, striped, tmp_path, vocabulary):
    with pytest.raises(AnalysisException, match="already exists"):
        striped.write(documents(spark, tmp_path, [(1, "a")]), vocabulary)


def test_empty_input_produces_empty_store(spark, empty_dir):
    assert stored_tokens(spark, empty_dir).collect() == []
