import random

import pytest
from pyspark.sql import functions as F

from postwright.llm import queries
from postwright.llm.top_k import quantize, top_k_search
from postwright.queries import get_query_sql
from tests.comparing import assert_matches_sql


def make_vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")


def brute_force(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize(
    "largest, k", [(0, 3), (1, 7), (40, 5), (40, 500), (1 << 28, 4)]
)
def test_matches_brute_force_including_ties_and_scores_beyond_double_precision(
    spark, largest, k
):
    rng = random.Random(largest)
    rows = [
        (vec_id, [rng.randint(-largest, largest) for _ in range(6)])
        for vec_id in range(-50, 100)
    ]
    result_df = top_k_search(
        make_vectors(spark, rows[::3]), make_vectors(spark, rows), k, block_rows=32
    )
    assert sorted(result_df.collect()) == sorted(brute_force(rows[::3], rows, k))


def test_edge_case_rows_and_empty_input(spark):
    valid_rows = [
        (0, [1, 2]),
        (1, [3]),
        (1, [3]),
        (2, []),
        (3, [-1, 5, 9]),
        (6, [(1 << 57) + 1, 0]),
    ]
    invalid_rows = [(None, [9, 9]), (4, None), (5, [9, None])]
    edge_case_df = make_vectors(spark, valid_rows + invalid_rows).withColumns(
        {name: F.lit("mine") for name in ("row", "score", "low")}
    )
    assert sorted(top_k_search(edge_case_df, edge_case_df, 3).collect()) == sorted(
        brute_force(valid_rows, valid_rows, 3)
    )
    empty_df = make_vectors(spark, [])
    single_row_df = make_vectors(spark, valid_rows[:1])
    assert all(
        top_k_search(*inputs, 3).isEmpty()
        for inputs in (
            (edge_case_df, empty_df),
            (empty_df, edge_case_df),
            (single_row_df, single_row_df),
        )
    )


def test_scores_are_exact_across_int64_range_and_overflow_raises(spark):
    scores = [2**63 - 1, 2**63 - 2, 2**62, 3 * 2**60, 0, -(2**63) + 1, -(2**63)]
    candidate_rows = [
        *((vec_id, [score]) for vec_id, score in enumerate(scores, 1)),
        (9, [7, 2**62, -(2**62)]),
    ]
    query_rows = [(0, [1, 2**62, 2**62])]
    for k in (3, 7):
        result_df = top_k_search(
            make_vectors(spark, query_rows),
            make_vectors(spark, candidate_rows + query_rows),
            k,
        )
        assert sorted(result_df.collect()) == list(
            brute_force(query_rows, candidate_rows, k)
        )
    with pytest.raises(Exception, match="vectors 0 and 1 does not fit 64 bits"):
        top_k_search(
            make_vectors(spark, query_rows), make_vectors(spark, [(1, [0, 1, 1])]), 1
        )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    components = F.lit(
        [-0.01, 0.5, float("nan"), float("inf"), float("-inf"), None]
    ).cast("array<float>")
    assert spark.range(1).select(quantize(components, 64)).first()[0] == [
        -1,
        32,
        None,
        None,
        None,
        None,
    ]
    with pytest.raises(Exception, match="does not fit 64 bits"):
        spark.range(1).select(quantize(F.lit([3e38]), 64)).first()


def test_query_matches_reference_sql(spark, sample_tables):
    assert_matches_sql(
        queries.nearest_vectors(spark, sample_tables),
        get_query_sql(queries.nearest_vectors),
        sample_tables,
    )
