"""Embedding tests and brute-force baselines for nearest neighbours and clustering."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import run_sql
from versemill.functions.arrays import from_matrix, normalize_rows
from versemill.operators.embedding import WordVectors
from versemill.plans.feature_space_sql import SONG_VECTORS_SQL


def load_unit_vectors(sql, folder):
    """Run an (id, vector) query and return the sorted ids and their unit vectors, excluding zero vectors."""
    ids, vectors = run_sql(f"{sql} ORDER BY 1", folder).to_pydict().values()
    is_nonzero = np.array(vectors).any(axis=1)
    return np.array(ids)[is_nonzero], normalize_rows(np.array(vectors)[is_nonzero])


def load_song_unit_vectors(folder):
    return load_unit_vectors(
        f"SELECT row_id, features FROM ({SONG_VECTORS_SQL})", folder
    )


def pairwise_cosine_similarity(unit_vectors):
    return unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))


def brute_force_neighbours(ids, unit_vectors, k):
    similarity = pairwise_cosine_similarity(unit_vectors)
    nearest = np.argsort(-similarity.round(9), axis=1, kind="stable")[
        :, : min(k, len(ids) - 1)
    ]
    return [
        (ids[row].item(), rank, ids[column].item(), similarity[row, column].item())
        for row, columns in enumerate(nearest)
        for rank, column in enumerate(columns, 1)
    ]


def assert_neighbour_recall(neighbours_df, ids, unit_vectors, k=5):
    query_ids, ranks, neighbour_ids, similarity = map(
        np.array, zip(*sorted(neighbours_df.collect()))
    )
    query_indices = np.searchsorted(ids, query_ids)
    exact_similarity = pairwise_cosine_similarity(unit_vectors)
    assert query_ids.tolist() == np.repeat(ids, k).tolist() and ranks.tolist() == list(
        range(1, k + 1)
    ) * len(ids)
    assert len(set(zip(query_ids, neighbour_ids))) == len(query_ids)
    np.testing.assert_allclose(
        similarity,
        exact_similarity[query_indices, np.searchsorted(ids, neighbour_ids)],
        atol=1e-7,
    )
    assert (np.diff(similarity.reshape(-1, k)) <= 1e-9).all()
    assert (
        np.mean(similarity >= np.sort(exact_similarity)[query_indices, -k] - 1e-6)
        >= 0.8
    )


def make_points_df(spark, vectors):
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(vectors)), "vector": from_matrix(vectors)})
    )


def generate_random_points(num_points):
    """Generate random points, a third of which are identical."""
    vectors = np.random.default_rng(1).normal(size=(num_points, 10)).astype(np.float32)
    vectors[::3] = vectors[0]
    return vectors


def k_means_cost(points, num_clusters, seed):
    centroids = points[
        np.random.default_rng(seed).choice(len(points), num_clusters, replace=False)
    ]
    for _ in range(60):
        assignments = (points @ centroids.T - (centroids**2).sum(1) / 2).argmax(1)
        centroids = np.array(
            [
                points[assignments == n].mean(0) if n in assignments else centroids[n]
                for n in range(num_clusters)
            ]
        )
    return ((points - centroids[assignments]) ** 2).sum()


def test_compact_embeddings_unpack_to_mean_vectors(spark, either_lookup):
    vectors_df = spark.createDataFrame(
        [("a", [3.0, 1.0]), ("b", [-3.0, -1.0])], "word string, vector array<float>"
    )
    word_lists = [
        ["a", "b", "a", "other"],
        [],
        None,
        ["a", "b"],
        ["other"],
        ["b"] * 70_000,
    ]
    songs = spark.createDataFrame(
        list(enumerate(word_lists)), "id int, words array<string>"
    ).coalesce(1)
    compact_df, unpack = WordVectors(vectors_df, 2).embed_compactly(
        songs, F.col("words"), ["id"]
    )
    arrow_table = compact_df.toArrow().sort_by("id")
    assert arrow_table["id"].to_pylist() == [0, 5] and unpack(
        arrow_table["features"]
    ).tolist() == [[0.75, 0.25], [-3, -1]]
