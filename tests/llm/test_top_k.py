import math
from collections import Counter

import pytest
from pyspark import Broadcast
from pyspark.sql.functions import col

from staffweave.llm.top_k import quantize, top_k
from tests.llm.corpora import collect_row_counts, with_conflicting_columns


def brute_force_top_k(queries, candidates, k):
    def filter_valid(rows):
        return [
            (vec_id, vector)
            for vec_id, vector in rows
            if None not in (vec_id, vector) and None not in vector
        ]

    def score(left, right):
        return max(
            min(sum(a * b for a, b in zip(left, right, strict=False)), 2**63 - 1),
            -(2**63),
        )

    for query_id, query in filter_valid(queries):
        ranked = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in filter_valid(candidates)
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def assert_equals_brute_force(spark, queries, candidates, k, **options):
    dfs = (
        with_conflicting_columns(
            spark.createDataFrame(rows, "vec_id long, vector array<long>")
        ).coalesce(3)
        for rows in (queries, candidates)
    )
    actual = collect_row_counts(
        top_k(*dfs, k, **options), "query_id", "rank", "vec_id", "score"
    )
    assert actual == Counter(brute_force_top_k(queries, candidates, k))


@pytest.mark.parametrize(("spread", "queries_per_block"), [(1000, 4096), (1, 8)])
def test_matches_brute_force_with_many_ties(spark, rng, spread, queries_per_block):
    vectors = [[rng.randint(-spread, spread) for _ in range(6)] for _ in range(200)]
    rows = list(
        zip(
            rng.sample(range(-500, 500), 300), vectors + [vectors[0]] * 100, strict=True
        )
    )
    assert_equals_brute_force(
        spark, rows[::15], rows, 10, queries_per_block=queries_per_block
    )


def test_edge_case_rows_and_fewer_candidates_than_k(spark):
    rows = [
        (1, [3, 4]),
        (1, [3, 4]),
        (2, [-1]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [9, 9]),
        (6, [1, 1, 7]),
    ]
    assert_equals_brute_force(spark, rows, rows, 10)


def test_query_broadcasts_are_destroyed_and_result_remains_readable(spark, monkeypatch):
    destroy_calls = []
    original_destroy = Broadcast.destroy
    monkeypatch.setattr(
        Broadcast,
        "destroy",
        lambda broadcast: destroy_calls.append(original_destroy(broadcast)),
    )
    rows = [(vec_id, [vec_id % 3, 1]) for vec_id in range(4)]
    assert_equals_brute_force(spark, rows, rows, 2, queries_per_block=2)
    assert len(destroy_calls) == 2


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [
        (1, [2**30, 1]),
        (2, [2**30, 2]),
        (3, [2**30, 3]),
        (4, [-(2**62), 0]),
        (5, [2**62, 0]),
    ]
    assert_equals_brute_force(spark, rows, rows, 2)


@pytest.mark.parametrize(
    ("queries", "candidates"),
    [([], []), ([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])],
)
def test_empty_input_or_self_match_returns_no_rows(spark, queries, candidates):
    assert_equals_brute_force(spark, queries, candidates, 3)


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.0001, 0.9999], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = spark.createDataFrame(
        [(vector,) for vector in vectors], "embedding array<float>"
    )
    assert [row[0] for row in df.select(quantize(col("embedding"))).collect()] == [
        [512, -1, 1023],
        [],
        *[None] * 4,
    ]
