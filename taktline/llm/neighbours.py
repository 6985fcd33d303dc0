"""Approximate nearest neighbour search by cosine similarity over a sharded HNSW index.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors are spread
evenly. Each shard is stored as one row of flat arrays. Each block of queries searches every shard,
the candidates are rescored exactly, and Spark merges the per-shard top-k results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from taktline.llm import hnsw
from taktline.llm.arrays import group_ids_and_positions, mix64, counts_to_offsets
from taktline.llm.batches import lists
from taktline.session import get_shuffle_partitions
from taktline.sources.folders import materialize

_INDEX_SCHEMA = """dimensions int, shard long, n_shards long, degree int, vectors array<double>,
    neighbours array<int>, vec_ids array<long>, id_offsets array<long>"""
_QUERIES_PER_STEP = 1024


@dataclass(frozen=True)
class GraphSettings:
    """HNSW build parameters: vectors per shard, edges per node and construction beam width."""

    shard_rows: int = 4096
    degree: int = 16
    build_width: int = 64


def build_index(
    vectors: DataFrame, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Index all valid ``vec_id`` and ``embedding`` rows; the result can be written out as is.

    A row is skipped if its id is null, or its vector is null, all zeros, or contains a null or
    non-finite value. Identical vectors share a node, and duplicate rows are indexed once.
    """

    def build_shard_index(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        embeddings = _to_embedding_matrix(table)
        _, first_idx, node_ids = np.unique(
            embeddings + 0.0, axis=0, return_index=True, return_inverse=True
        )
        min_ids = np.full(len(first_idx), ids.max())
        np.minimum.at(min_ids, node_ids, ids)
        permutation = np.argsort(mix64(min_ids.view(np.uint64)), kind="stable")
        node_ids, ids = np.unique(
            np.stack([np.argsort(permutation)[node_ids], ids]), axis=1
        )
        unique_vectors = embeddings[first_idx[permutation]]
        arrays = {
            "vectors": unique_vectors.ravel(),
            "neighbours": hnsw.build_graph(
                _normalize_vectors(unique_vectors),
                settings.degree,
                settings.build_width,
            ),
            "vec_ids": ids,
            "id_offsets": counts_to_offsets(np.bincount(node_ids)),
        }
        return pa.table(
            {name: table[name][:1] for name in ("dimensions", "shard", "n_shards")}
            | {"degree": pa.array([settings.degree], pa.int32())}
            | {name: lists([0, len(values)], values) for name, values in arrays.items()}
        )

    sharded = _assign_shards(
        _filter_valid_vectors(vectors), settings.shard_rows, "shard"
    )
    return _repartition_and_group(sharded, "dimensions", "shard").applyInArrow(
        build_shard_index, _INDEX_SCHEMA
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    search_width: int = 96,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each valid query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. Queries have the same
    columns as the indexed rows and are compared only with vectors of the same dimension and a
    different id. The score is the cosine similarity of the original vectors in double precision,
    with ties broken by the smaller id. Rows that share an id are deduplicated, keeping the highest
    score. A larger ``search_width`` improves recall. ``index`` should be a materialized table.
    """

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        batches = block.to_batches(_QUERIES_PER_STEP)
        hits = pa.concat_tables(
            _search_shard(shard, batches, k, max(search_width, k + 1))
        )
        # Rows that share an id are in the same shard or block, so they can be deduplicated locally.
        pairs = hits.group_by(["query_id", "vec_id"], use_threads=False)
        return pairs.aggregate([("score", "max")]).rename_columns(
            {"score_max": "score"}
        )

    query_blocks = materialize(
        _assign_shards(_filter_valid_vectors(queries), block_rows, "block")
    )
    keys = "dimensions", "shard", "block"
    candidates = (
        _repartition_and_group(
            _replicate_across_shards(index, query_blocks, "block"), *keys
        )
        .cogroup(
            _repartition_and_group(
                _replicate_across_shards(query_blocks, index, "shard"), *keys
            )
        )
        .applyInArrow(search_block, "query_id long, vec_id long, score double")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    # Spark applies the per-query top-k limit within each task before the shuffle.
    return candidates.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>"),
        F.size("embedding").alias("dimensions"),
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _assign_shards(df: DataFrame, target_rows: int, shard_col: str) -> DataFrame:
    """Hash vectors of each dimension into shards of about ``target_rows``; add the shard count."""
    count_col = f"n_{shard_col}s"
    counts = df.groupBy("dimensions").agg(
        F.ceil(F.count("*") / target_rows).alias(count_col)
    )
    return _join_counts_by_dimension(df, counts).withColumn(
        shard_col, F.pmod(F.xxhash64("vec_id"), count_col)
    )


def _replicate_across_shards(
    df: DataFrame, other: DataFrame, shard_col: str
) -> DataFrame:
    """Replicate each row once per shard of ``other`` with the same vector dimension."""
    count_col = f"n_{shard_col}s"
    counts = other.select("dimensions", count_col).distinct()
    shard_ids = F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))
    return _join_counts_by_dimension(df, counts).withColumn(shard_col, shard_ids)


def _join_counts_by_dimension(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Add per-dimension counts via a literal map, as normally all vectors have one dimension."""
    count_map = F.create_map(
        *(F.lit(value) for row in counts.collect() for value in row)
    )
    return df.withColumn(
        counts.columns[1], count_map.cast("map<int, long>")[F.col("dimensions")]
    )


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group with a fixed partition count, since these rows are small but expensive to process."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def _search_shard(
    shard: pa.Table, batches: list[pa.RecordBatch], k: int, beam_width: int
) -> Iterator[pa.Table]:
    """Yield the top ``k`` matches in one shard for each query, one table per batch."""
    flat_vectors, neighbours, vec_ids, id_offsets = (
        shard[name][0].values.to_numpy()
        for name in ("vectors", "neighbours", "vec_ids", "id_offsets")
    )
    vectors = _rescale_vectors(flat_vectors.reshape(-1, shard["dimensions"][0].as_py()))
    unit_vectors = _normalize_vectors(vectors)
    norms = _norms(vectors)
    for batch in batches:
        queries, query_ids = (
            _rescale_vectors(_to_embedding_matrix(batch)),
            batch["vec_id"].to_numpy(),
        )
        degree = shard["degree"][0].as_py()
        beam = hnsw.search_graph(
            unit_vectors, neighbours, degree, _normalize_vectors(queries), beam_width
        )
        dot_products = np.column_stack(
            [_ordered_sum(vectors[nodes] * queries) for nodes in beam.T]
        )
        cosines = dot_products / (_norms(queries)[:, None] * norms[beam])
        query_idx = np.nonzero(beam >= 0)[0]
        node_ids = beam[beam >= 0]
        scores = cosines[beam >= 0]
        # Only a node's first k + 1 ids can be in the top k; one of them may be the query's own id.
        hit_idx, positions = group_ids_and_positions(
            np.minimum(np.diff(id_offsets)[node_ids], k + 1)
        )
        query_idx = query_idx[hit_idx]
        scores = scores[hit_idx]
        match_ids = vec_ids[id_offsets[node_ids[hit_idx]] + positions]
        order = np.lexsort((match_ids, -scores, query_idx))
        order = order[(match_ids != query_ids[query_idx])[order]]
        top_k = order[group_ids_and_positions(np.bincount(query_idx[order]))[1] < k]
        yield pa.table(
            {
                "query_id": query_ids[query_idx[top_k]],
                "vec_id": match_ids[top_k],
                "score": scores[top_k],
            }
        )


def _to_embedding_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(table["embedding"]).to_numpy().reshape(len(table), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale by powers of two to avoid overflow or underflow when squaring; preserves cosines."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return (scaled / _norms(scaled)[:, None]).astype(np.float32)


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(_ordered_sum(vectors * vectors))


def _ordered_sum(terms: np.ndarray) -> np.ndarray:
    """Sum each row from left to right, so that identical vectors tie exactly on every machine."""
    return np.cumsum(terms, axis=1)[:, -1]
