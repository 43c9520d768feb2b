"""Pruned top-k search returns exactly the same results as brute-force search."""

import math
import random

import pytest

from tests.compare import assert_results_equal, to_sorted_rows
from tests.llm.corpus import run_duckdb_query, write_tables
from tillstream.llm import jobs
from tillstream.llm.top_k import top_k

SCHEMA = "vec_id long, vector array<long>, score string"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in sorted(queries):
        negated_scores = [
            (
                -max(
                    -(2**63), min(2**63 - 1, sum(a * b for a, b in zip(query, vector)))
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(negated_scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def search(spark, queries, candidates, k, **options):
    tables = ([(*row, "clash") for row in rows] for rows in (queries, candidates))
    return to_sorted_rows(
        top_k(*(spark.createDataFrame(rows, SCHEMA) for rows in tables), k, **options)
    )


def test_nearest_vectors_matches_reference_sql(spark, corpus_dir):
    expected = run_duckdb_query(jobs.NEAREST_VECTORS_SQL, corpus_dir)
    assert_results_equal(jobs.nearest_vectors(spark, corpus_dir), expected)


def test_invalid_vectors_are_excluded(spark, tmp_path):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = [(0, [1.0, -0.001]), (1, [0.5, 0.5]), (2, [0.0, 0.0]), (None, [9.0, 9.0])]
    rows += zip(range(50, 300, 50), invalid_vectors)
    result_df = jobs.nearest_vectors(spark, write_tables(tmp_path, embeddings=rows))
    assert to_sorted_rows(result_df) == [(0, 1, 1, 256 * 128 - 128), (0, 2, 2, 0)]


@pytest.mark.parametrize("block_bytes", [1 << 24, 4_000])
def test_handles_skewed_norms_and_tied_scores(spark, block_bytes):
    rng = random.Random(8)

    def random_vector():
        scale = rng.choice([1, 1, 1, 10, 1000])
        return [scale * rng.randint(-2, 2) for _ in range(6)]

    vectors = (
        [random_vector() for _ in range(1500)] + [[0] * 6] * 20 + [[2000] * 6] * 700
    )
    rng.shuffle(vectors)
    candidates = list(enumerate(vectors))
    queries = [*candidates[::20], (-1, [0] * 6)]
    actual = search(spark, queries, candidates, 4, block_bytes=block_bytes)
    assert actual == list(brute_force_top_k(queries, candidates, 4))


def test_handles_ragged_vectors_duplicate_ids_and_overflow(spark):
    large_value = 2**62
    vectors = [
        [],
        [3],
        [1, 2, 3],
        [large_value, large_value],
        [-large_value, -large_value],
        [2**53 + 1],
        [4, -4, 1],
    ]
    rows = list(enumerate([*vectors, [1] * 5_000]))
    with_duplicates = [*rows, rows[2], (1, [9])]
    assert search(spark, with_duplicates, with_duplicates, 10) == list(
        brute_force_top_k(rows, rows, 10)
    )


def test_query_matches_own_id_when_exclusion_is_disabled(spark):
    assert search(spark, [(1, [2])], [(1, [3])], 5, exclude_same_id=False) == [
        (1, 1, 1, 6)
    ]
