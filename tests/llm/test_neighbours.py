"""Test nearest neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from palitan.llm import neighbours, queries
from palitan.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from palitan.llm.neighbours import SearchConfig, exact_neighbours, nearest_neighbours
from tests.llm import naive
from tests.llm.corpus import add_conflicting_columns
from tests.support.compare import assert_same_rows, collect_sorted_tuples


def embeddings(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(2)


def assert_recall(result_df, vectors, query_ids, k=10):
    rows = collect_sorted_tuples(result_df)
    expected = list(naive.find_nearest_neighbours(vectors, query_ids, k))
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    assert rows == sorted(rows, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, neighbour_id, distance in rows:
        assert neighbour_id != query_id
        assert distance == pytest.approx(
            math.dist(vectors[query_id], vectors[neighbour_id]), rel=1e-12
        )
    assert len(
        {row[::2] for row in rows} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def test_query_recall_is_at_least_90_percent(spark, corpus_dir, corpus):
    vectors = dict(corpus.sql("SELECT vec_id, embedding FROM embeddings").fetchall())
    query_ids = sorted(vec_id for vec_id in vectors if vec_id % 100 == 0)
    assert_recall(queries.similar_vectors(spark, corpus_dir), vectors, query_ids)


def test_handles_varying_cluster_norms_and_skew_from_duplicate_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 32)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 20)) * rng.uniform(1, 9, (30, 1))
    matrix = centres[rng.integers(30, size=1_500)] + rng.normal(size=(1_500, 20))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings_df = embeddings(spark, vectors.items())
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    query_ids = range(0, 1_500, 10)
    assert_recall(nearest_neighbours(embeddings_df, queries_df), vectors, query_ids)
    assert_same_rows(
        exact_neighbours(embeddings_df, queries_df),
        naive.find_nearest_neighbours(vectors, query_ids, 10),
    )


def test_handles_invalid_vectors_ties_and_duplicate_rows(spark):
    valid_vectors = {
        0: [1.0, 0.0],
        3: [0.0, 1.0],
        2: [0.0, -1.0],
        -1: [-1e30, 1e-30],
        9: [1.0, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [*valid_vectors.items(), (3, [0.0, 1.0]), (9, [1.0]), (None, [1.0, 1.0])]
    rows += enumerate(invalid_vectors, start=20)
    embeddings_df = add_conflicting_columns(
        embeddings(spark, rows), "cell", "rank", "distance", "query_id"
    )
    assert_same_rows(
        nearest_neighbours(embeddings_df, embeddings_df),
        naive.find_nearest_neighbours(valid_vectors, valid_vectors, 10),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    embeddings_df = embeddings(spark, rows)
    assert not collect_sorted_tuples(nearest_neighbours(embeddings_df, embeddings_df))


def test_finds_neighbours_for_outlier_query(spark):
    vectors = dict(
        enumerate((np.random.default_rng(1).normal(size=(300, 16)) + 50).tolist())
    )
    outlier = {-1: [-50.0] * 16}
    embeddings_df = embeddings(spark, vectors.items())
    queries_df = embeddings(spark, outlier.items())
    result_df = nearest_neighbours(embeddings_df, queries_df, SearchConfig(k=3))
    assert_same_rows(
        result_df, naive.find_nearest_neighbours(vectors | outlier, outlier, 3)
    )


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]]) / math.sqrt(2)
    np.testing.assert_allclose(
        hadamard_transform(np.eye(8)), np.kron(h2, np.kron(h2, h2))
    )


@pytest.mark.parametrize("n_dims", [1, 5, 64])
def test_probes_start_at_query_bucket_and_visit_each_bucket_once(n_dims):
    index = CrossPolytopeLSH(n_dims, n_bits=9, n_tables=1)
    vectors = np.random.default_rng(0).normal(size=(20, n_dims))
    probes = index.probes(vectors, 0, 2**9)
    assert (probes[:, 0] == index.buckets(vectors, 0)).all()
    assert (np.sort(probes) == np.arange(2**9)).all()
    assert (probes[:, :7] == index.probes(vectors, 0, 7)).all()
