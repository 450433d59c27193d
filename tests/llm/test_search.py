"""Tests for exact top-k search against a brute-force reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomtally.llm import search
from roomtally.llm.search import top_k_inner_products
from tests.comparison import collect_sorted_tuples
from tests.rows import table


def _make_vectors_df(spark, rows, element_type="long"):
    return table(spark, f"vec_id long, embedding array<{element_type}>", rows)


def _brute_force_top_k(queries: dict, data: dict, k: int) -> list[tuple]:
    result = []
    for query_id, query_vector in queries.items():
        scores = {
            vec_id: sum(a * b for a, b in zip(query_vector, vector))
            for vec_id, vector in data.items()
        }
        top_ids = sorted(
            set(scores) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        result += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return sorted(result)


def _search(spark, queries: dict, data: dict, k: int, **options) -> list[tuple]:
    input_dfs = _make_vectors_df(spark, queries.items()), _make_vectors_df(
        spark, data.items()
    )
    return collect_sorted_tuples(
        top_k_inner_products(*input_dfs, k, skip_own_id=True, **options)
    )


def test_handles_ties_skew_and_zero_vectors_across_blocks(spark, as_if_large):
    rows = np.random.default_rng(0).integers(-4, 5, size=(400, 5)).tolist()
    data = dict(enumerate([*rows, *[[4, 4, 0, 0, 1]] * 200, [0] * 5, [], [9]]))
    queries = {
        vec_id: vector
        for vec_id, vector in data.items()
        if vec_id % 5 == 0 or vec_id > 599
    }
    actual = _search(spark, queries, data, 4, query_block=16, data_block=100)
    assert actual == _brute_force_top_k(queries, data, 4)


def test_routing_prunes_distant_clusters(spark, monkeypatch):
    rng, plans = np.random.default_rng(1), []
    rows = 1000 * np.eye(8, dtype=int)[np.arange(800) % 8] + rng.integers(
        -20, 21, size=(800, 8)
    )
    data = dict(enumerate(rows.tolist()))
    queries = {vec_id: data[vec_id] for vec_id in range(0, 800, 9)}
    original_blocks = search._SearchPlan.blocks
    monkeypatch.setattr(
        search._SearchPlan,
        "blocks",
        lambda plan: plans.append(plan) or original_blocks(plan),
    )
    assert _search(spark, queries, data, 3, query_block=10) == _brute_force_top_k(
        queries, data, 3
    )
    routes = plans[0].data_routes
    assert sum(map(len, routes)) < 0.4 * len(routes) * len(plans[0].needed)


def test_scores_beyond_double_precision_are_exact(spark):
    data = {1: [2**30, 1], 2: [2**30, 2], 3: [2**30, 3]}
    assert _search(spark, data, data, 5) == _brute_force_top_k(data, data, 5)


def test_raises_when_inner_product_could_overflow(spark):
    with pytest.raises(OverflowError):
        _search(spark, {1: [2**32]}, {2: [2**32]}, 1)


def test_skips_invalid_vectors_and_deduplicates_ids(spark):
    invalid_vectors = [None, [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0]]
    rows = [
        (1, [1.0, 0.0]),
        (2, [0.5, 1.0]),
        (2, [0.5, 1.0]),
        (None, [9.0]),
        *enumerate(invalid_vectors, 3),
    ]
    vectors_df = _make_vectors_df(spark, rows, "float").withColumns(
        {"cell": F.lit(1), "id": F.lit(2)}
    )
    result_df = top_k_inner_products(vectors_df, vectors_df, 5)
    assert collect_sorted_tuples(result_df) == [
        (1, 1, 1, 1.0),
        (1, 2, 2, 0.5),
        (2, 1, 2, 1.25),
        (2, 2, 1, 0.5),
    ]


def test_empty_queries_or_data_return_no_rows(spark):
    assert _search(spark, {}, {1: [1]}, 3) == _search(spark, {1: [1]}, {}, 3) == []
