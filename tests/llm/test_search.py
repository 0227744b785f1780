"""Tests for top-k search, compared with brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from tallydesk.llm import search
from tallydesk.llm.queries import nearest_vectors
from tallydesk.llm.search import quantize_embeddings, find_top_k_inner_products
from tallydesk.llm.sql import NEAREST_VECTORS
from tallydesk.session import create_literal_df
from tests.compare import assert_same_rows, create_duckdb_connection
from tests.llm.corpus_data import add_conflicting_columns


def make_quantized_vectors_df(spark, rows):
    return quantize_embeddings(
        add_conflicting_columns(
            create_literal_df(spark, rows, "vec_id long, embedding array<double>")
        )
    )


def brute_force_top_k(rows: list[tuple], k: int) -> list[tuple]:
    valid_rows = [
        row
        for row in rows
        if None not in row and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    vectors = dict(
        sorted(
            (
                (vec_id, [math.floor(256 * x) for x in vector])
                for vec_id, vector in valid_rows
            ),
            reverse=True,
        )
    )
    results = []
    for query_id, query in vectors.items():
        products = {
            vec_id: sum(map(math.prod, zip(query, vector, strict=False)))
            for vec_id, vector in vectors.items()
        }
        del products[query_id]
        scores = sorted(
            (-min(max(product, -(2**63)), 2**63 - 1), vec_id)
            for vec_id, product in products.items()
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return results


@pytest.mark.parametrize("block_rows", [70, 8192])
def test_top_k_handles_clusters_ties_and_edge_case_vectors(spark, block_rows):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(6, 4)) * [[0.1], [1], [1], [1], [3], [3]]
    clustered = centroids[rng.integers(6, size=200)] + rng.normal(size=(200, 4)) / 200
    edge_cases = [
        None,
        [],
        [1.0],
        [0.0] * 4,
        [None, 1.0],
        [math.nan],
        [-math.inf],
        [0.5] * 9,
        [-0.001] * 4,
    ]
    large_vectors = [[0.0] * 9 + [value] for value in (1e7, 3e12, -3e12, 3e12)]
    rows = [
        *enumerate([*clustered.tolist(), *edge_cases, *large_vectors]),
        (None, [9.0] * 4),
        (3, [8.0] * 4),
        (3, [8.0] * 4),
    ]
    vectors_df = make_quantized_vectors_df(spark, rows)
    result_df = find_top_k_inner_products(
        add_conflicting_columns(vectors_df),
        vectors_df,
        5,
        pivots=8,
        sample=40,
        block_rows=block_rows,
    )
    assert_same_rows(result_df, brute_force_top_k(rows, 5))


@pytest.mark.parametrize("size", [1_400, 4_200, 3e7, 1e8])
def test_scores_keep_integer_precision_at_any_magnitude(spark, size):
    similar_vectors = (size + np.random.default_rng(2).integers(3, size=(40, 4))) / 256
    rows = list(enumerate(similar_vectors.tolist()))
    vectors_df = make_quantized_vectors_df(spark, rows)
    assert_same_rows(
        find_top_k_inner_products(vectors_df, vectors_df, 5), brute_force_top_k(rows, 5)
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_top_k_handles_fewer_than_k_candidates(spark, count):
    rows = [(vec_id, [-1.0, vec_id / 2]) for vec_id in range(count)]
    vectors_df = make_quantized_vectors_df(spark, rows)
    assert_same_rows(
        find_top_k_inner_products(vectors_df, vectors_df, 5), brute_force_top_k(rows, 5)
    )


def test_upper_bounds_hold_and_prune_most_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(20, 32)) * 99
    vectors = np.floor(
        centroids[rng.integers(20, size=2000)] + rng.normal(size=(2000, 32))
    )
    pivot_distances = np.linalg.norm(
        search._select_farthest_first_pivots(vectors, 32)[:, None] - vectors, axis=2
    )
    upper_bounds = search._compute_score_upper_bounds(
        pivot_distances, pivot_distances[:, 0]
    )
    scores = vectors @ vectors[0]
    assert (upper_bounds >= scores).all()
    assert (upper_bounds >= np.sort(scores)[-5]).mean() < 0.1


def test_nearest_vectors_match_reference_sql_on_sample_data(spark, sample_data):
    result_df = nearest_vectors(spark, sample_data)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    with create_duckdb_connection(sample_data) as connection:
        assert_same_rows(result_df, connection.sql(NEAREST_VECTORS).fetchall())
