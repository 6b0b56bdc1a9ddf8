import random

import numpy as np
import pytest

from eventshare.llm.hamming_search import find_nearest_codes, sign_code
from eventshare.llm.jobs import hamming_neighbours
from tests.llm.support import read_rows
from tests.support import assert_rows

SCHEMA = "id long, code binary, distance string"


def brute_force(queries: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    def parse_valid_codes(input_rows: list[tuple]) -> set[tuple[int, int]]:
        valid_rows = (row for row in input_rows if row[0] is not None and row[1])
        return {
            (id_, int.from_bytes(code.ljust(16, b"\0"))) for id_, code, *_ in valid_rows
        }

    result, candidates = [], parse_valid_codes(rows)
    for query in parse_valid_codes(queries):
        nearest = sorted(
            ((query[1] ^ code).bit_count(), id_) for id_, code in candidates - {query}
        )
        result += [
            (query[0], rank, id_, d) for rank, (d, id_) in enumerate(nearest[:k], 1)
        ]
    return result


def test_neighbours_of_every_twentieth_embedding_match_brute_force(
    spark, sample_tables
):
    vectors = read_rows(sample_tables, "embeddings", "vec_id", "embedding")
    rows = [(id_, np.packbits(np.array(v or []) > 0).tobytes()) for id_, v in vectors]
    expected = brute_force([row for row in rows if row[0] % 20 == 0], rows, 10)
    assert_rows(hamming_neighbours(spark, sample_tables).drop("radius"), expected)


def test_clusters_duplicates_and_edge_cases_match_brute_force_with_small_chunks(spark):
    rng = random.Random(0)
    codes = [rng.getrandbits(40) for _ in range(400)]
    codes += [
        codes[0] ^ 1 << rng.randrange(40) ^ 1 << rng.randrange(40) for _ in range(200)
    ]
    codes += [codes[1]] * 200
    rows = [(id_, code.to_bytes(5), "extra") for id_, code in enumerate(codes)]
    edge_cases = [
        rows[7],
        (7, rows[9][1], None),
        (None, b"abcde", None),
        (900, None, None),
    ]
    rows += [*edge_cases, (901, b"", None), (902, b"ab", None)]
    queries = rows[::7] + rows[-6:]
    input_dfs = (spark.createDataFrame(data, SCHEMA) for data in (queries, rows))
    result = find_nearest_codes(*input_dfs, k=4, slab_rows=32).collect()
    assert_rows([row[:4] for row in result], brute_force(queries, rows, 4))
    radius_by_query = {row.query_id: row.radius for row in result}
    assert radius_by_query[0] == radius_by_query[700] == 0 < radius_by_query[14]


@pytest.mark.parametrize("n_queries, n_rows", [(2, 3), (2, 0), (0, 0)])
def test_returns_all_candidates_when_fewer_than_k(spark, n_queries, n_rows):
    rows = [(1, b"\x00", None), (2, b"\xff", None), (3, b"\x0f", None)]
    queries, rows = rows[:n_queries], rows[:n_rows]
    result = find_nearest_codes(
        *(spark.createDataFrame(data, SCHEMA) for data in (queries, rows))
    )
    assert_rows(result.drop("radius"), brute_force(queries, rows, 10))


def test_sign_codes_are_padded_and_treat_null_and_nan_as_negative(spark):
    vectors = [
        ([1.0, -1.0, 0.0, None, float("nan"), 2.0, 3.0, -4.0, 5.0],),
        ([],),
        (None,),
    ]
    codes = spark.createDataFrame(vectors, "v array<float>").select(sign_code("v"))
    assert [code for (code,) in codes.collect()] == [b"\x86\x80", b"", None]
