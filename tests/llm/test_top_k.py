"""Test term-at-a-time top-k search against brute-force pairwise scoring."""

import random

import pytest

from churnledger.llm.top_k import quantize, top_k
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, terms array<int>, weights array<long>"


def table(spark, vectors):
    rows = [(vec_id, list(terms), list(terms.values())) for vec_id, terms in vectors]
    return spark.createDataFrame(rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS block", "1 AS score"
    )


def reference_top_k(queries, candidates, k, exclude_self):
    results = []
    for query_id, query_terms in dict(queries).items():
        scores = sorted(
            (
                -sum(
                    weight * terms.get(term, 0) for term, weight in query_terms.items()
                ),
                vec_id,
            )
            for vec_id, terms in dict(candidates).items()
            if vec_id != query_id or not exclude_self
        )
        top_matches = enumerate(scores[:k], start=1)
        results += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_matches
        ]
    return sorted(results)


@pytest.mark.parametrize(
    "largest, block_rows, exclude_self", [(2, 16384, True), (2**27, 200, False)]
)
def test_sparse_vectors_with_ties_duplicates_and_negative_scores(
    spark, largest, block_rows, exclude_self
):
    rng = random.Random(largest)
    vectors = [
        (
            n,
            {
                t: rng.randint(-largest, largest)
                for t in rng.sample(range(30), rng.randrange(6))
            },
        )
        for n in rng.sample(range(-5000, 5000), 1100)
    ]
    vectors += [(n, {1: largest, 2: -1}) for n in range(6000, 6400)] + vectors[:50]
    queries = vectors[::5]
    result_df = top_k(
        table(spark, queries), table(spark, vectors), 5, exclude_self, block_rows
    )
    assert collect_sorted_rows(result_df) == reference_top_k(
        queries, vectors, 5, exclude_self
    )


def test_drops_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (1, [0.5, -0.001]),
        (2, [-0.5]),
        (3, []),
        (4, [0.0, 1.0, 0.003]),
        (None, [1.0]),
    ]
    rows += [(5, None), (6, [1.0, None]), (7, [float("nan")]), (8, [float("-inf")])]
    vectors_df = quantize(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    expected = [(1, [0, 1], [128, -1]), (2, [0], [-128]), (3, [], []), (4, [1], [256])]
    assert collect_sorted_rows(vectors_df) == expected
    result_df = top_k(vectors_df.where("vec_id = 1"), vectors_df, 5, exclude_self=True)
    assert collect_sorted_rows(result_df) == [
        (1, 1, 3, 0),
        (1, 2, 4, -256),
        (1, 3, 2, -16384),
    ]


def test_returns_no_rows_for_empty_input_or_only_self_match(spark):
    single_df = table(spark, [(1, {0: 1})])
    empty_df = table(spark, [])
    for queries_df, candidates_df in (
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ):
        assert top_k(queries_df, candidates_df, 3, exclude_self=True).collect() == []


def test_scores_wrap_on_int64_overflow(spark):
    vectors_df = table(spark, [(1, {0: 2**32}), (2, {0: 2**32 + 1})])
    result_df = top_k(vectors_df.where("vec_id = 1"), vectors_df, 2)
    assert collect_sorted_rows(result_df) == [(1, 1, 2, 2**32), (1, 2, 1, 0)]
