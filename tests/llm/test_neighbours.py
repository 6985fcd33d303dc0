"""Tests for nearest-neighbour search, validated against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from taktline.functions.frames import create_local_dataframe
from taktline.llm import queries
from taktline.llm.neighbours import GraphSettings, build_index, nearest_neighbours
from taktline.sources.folders import materialize
from tests.factory import values


def test_recall_and_exact_scores_on_unclustered_vectors(spark, corpus_of):
    vectors = np.random.default_rng(0).normal(size=(8000, 64)).astype(np.float32)
    result = queries.embedding_neighbours(
        spark, corpus_of(embeddings=enumerate(vectors.tolist()))
    )
    rows = values(result, "query_id", "rank", "vec_id", "score")
    normalized = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    assert [row[:2] for row in rows] == [
        (q, r) for q in range(0, 8000, 50) for r in range(1, 6)
    ]
    cosines = [normalized[query] @ normalized[vec_id] for query, _, vec_id, _ in rows]
    assert [row[3] for row in rows] == pytest.approx(cosines, 1e-12)
    top_k = {
        query: np.argsort(-normalized @ normalized[query])[1:6]
        for query in range(0, 8000, 50)
    }
    assert np.mean([vec_id in top_k[query] for query, _, vec_id, _ in rows]) >= 0.95


def test_ties_are_broken_by_id_and_dense_clusters_stay_reachable(spark):
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(10, 16)), 150, axis=0) + rng.normal(
        0, 0.02, (1500, 16)
    )
    vectors[1000:] = vectors[1000]
    vectors_df = create_local_dataframe(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
    )
    index = materialize(build_index(vectors_df, GraphSettings(shard_rows=600)))
    assert sorted(sum(values(index, "vec_ids"), [])) == list(range(1500))
    result = nearest_neighbours(
        index, vectors_df.filter("vec_id % 25 = 0"), block_rows=30
    )
    rows = values(result, "query_id", "rank", "vec_id")
    assert [vec_id for query, _, vec_id in rows if query == 1000] == list(
        range(1001, 1006)
    )
    assert [vec_id for query, _, vec_id in rows if query == 1475] == list(
        range(1000, 1005)
    )
    assert all(
        query // 150 == vec_id // 150 for query, _, vec_id in rows if query < 900
    )


def test_excludes_invalid_vectors(spark, corpus_of):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [0.0, 3e38]),
        (2, [1e-40, 0.0]),
        (3, [-1.0, 0.0]),
    ]
    rows += [(None, [1.0, 0.0]), (1000, [1.0, 0.0, 0.0])]
    rows += [(50 * (n + 1), vector) for n, vector in enumerate(invalid_vectors)]
    result = queries.embedding_neighbours(spark, corpus_of(embeddings=rows))
    assert result.dtypes[1] == ("rank", "int")
    assert values(result, *result.columns) == [
        (0, 1, 2, 1.0),
        (0, 2, 1, 0.0),
        (0, 3, 3, -1.0),
    ]
