"""Test the nearest-neighbour vector search against brute force."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from loadwright.llm import queries
from loadwright.llm.similarity.dimension_scan import ColumnBlocks, TopKScan
from loadwright.llm.similarity.neighbours import SearchSettings, nearest_neighbours
from loadwright.sources.small import create_local_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, score string, list string"


def create_vectors_df(spark, rows):
    return create_local_df(
        spark, [(*row, "clashing", "too") for row in rows], VECTORS_SCHEMA
    )


def compute_recall(rows, ids, matrix, query_ids, k):
    """Validate the ranks, order and scores of each query's results, then return the mean recall@k."""
    results = defaultdict(list)
    index_by_id = {vec_id: i for i, vec_id in enumerate(ids)}
    hits = 0
    for row in sorted(rows):
        results[row.query_id].append(row)
    assert sorted(results) == sorted(query_ids)
    for query_id, neighbours in results.items():
        scores = matrix @ matrix[index_by_id[query_id]]
        scores[index_by_id[query_id]] = -np.inf
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            [scores[index_by_id[row.vec_id]] for row in neighbours], rel=1e-12
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & set(ids[np.lexsort([ids, -scores.round(9)])[:k]])
        )
    return hits / k / len(results)


def test_vector_neighbours_query_meets_recall_target(spark, large_dir):
    embeddings = pq.read_table(f"{large_dir}/embeddings.parquet")
    ids = embeddings["vec_id"].to_numpy()
    matrix = np.array(embeddings["embedding"].to_pylist())
    result_df = queries.vector_neighbours(spark, large_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        compute_recall(result_df.collect(), ids, matrix, ids[ids % 20 == 0], 20) >= 0.95
    )


def test_recall_on_clusters_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(0)
    ids = np.arange(3000)
    matrix = rng.normal(size=(30, 40))[ids % 30] + rng.normal(size=(3000, 40)) / 2
    matrix *= rng.lognormal(0, 0.5, (3000, 1))
    matrix[::3] = matrix[0]
    vectors_df = create_vectors_df(spark, zip(ids.tolist(), matrix.tolist()))
    small_task_settings = SearchSettings(
        sample_rows=800, sample_queries=100, task_values=40 * 150
    )
    results = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), 10, small_task_settings
    ).collect()
    assert compute_recall(results, ids, matrix, ids[::10], 10) >= 0.9


def test_recall_with_hot_and_unqueried_segments(spark, as_if_large):
    rng = np.random.default_rng(1)
    ids = np.arange(1200)
    matrix = (
        np.eye(24)[np.where(ids % 3 == 0, 0, ids % 24)]
        + rng.normal(size=(1200, 24)) / 30
    )
    vectors_df = create_vectors_df(spark, zip(ids.tolist(), matrix.tolist()))
    queries_df = vectors_df.filter("vec_id % 3 = 0 OR vec_id = 1")
    results = nearest_neighbours(
        vectors_df, queries_df, 10, SearchSettings(task_values=24 * 100)
    ).collect()
    assert compute_recall(results, ids, matrix, [1, *ids[::3]], 10) >= 0.9


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, -1.0]),
        (4, [-1.0]),
        (4, [-1.0]),
        (6, [1e-200, 1e-200]),
    ]
    invalid_rows = [
        (7, None),
        (8, []),
        (9, [0.0, 0.0]),
        (10, [None, 1.0]),
        (11, [np.nan, 1.0]),
        (12, [np.inf, 1.0]),
    ]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, *invalid_rows, (None, [1.0, 1.0])]
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id > 6"), 20
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 3, 2),
        (0, 2, 5, 2),
        (0, 3, 6, 1e-200),
        (0, 4, 4, -1),
        (0, 5, 4, -1),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0])]])
def test_returns_no_rows_with_fewer_than_two_vectors(spark, rows):
    assert nearest_neighbours(
        create_vectors_df(spark, rows), create_vectors_df(spark, rows), 3
    ).isEmpty()


def test_higher_pruning_confidence_improves_recall():
    rng = np.random.default_rng(0)
    ids = np.arange(4000)
    matrix = rng.normal(size=(4000, 64))
    rotation = np.linalg.qr(rng.normal(size=(64, 64)))[0]
    blocks = ColumnBlocks(ids, matrix, rotation, 16)
    true_neighbours = np.argsort(-matrix[:100] @ matrix.T, axis=1)[:, 1:11]

    def measure_recall(confidence):
        scan = TopKScan(blocks, blocks, 10, confidence)
        for candidate_ids in np.split(ids, 40):
            scan.visit(ids[:100], candidate_ids)
        return np.mean(
            [
                np.isin(expected, actual).mean()
                for expected, actual in zip(true_neighbours, scan.rows)
            ]
        )

    assert measure_recall(0) < 0.9 < 0.99 <= measure_recall(2.1)
