"""Cluster near-duplicate documents with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

1. Deduplicate documents with identical shingle sets.
2. Generate candidate pairs. Each tree sorts the signatures starting at a different offset.
   Documents that agree on the first few values share a bucket (the ``region`` column), and larger
   buckets are split at a greater depth. Neighbours in sort order, which share the longest prefix,
   become candidates.
3. Verify candidates against their full shingle sets: first a few pairs per document, which
   connects most clusters, and then all pairs that still span two clusters.
4. In a large bucket, not all documents are neighbours. If one still spans several clusters, run an
   exact prefix filter on its documents' rarest shingles to find all remaining edges between them.

A cluster of a million near-duplicates thus costs a few million comparisons, not one per pair.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taktline.functions.joins import lookup
from taktline.llm.arrays import distinct_per_group, mix64, counts_to_offsets
from taktline.llm.batches import with_arrow_columns, lists
from taktline.llm.components import connected_components
from taktline.llm.expressions import quoted
from taktline.llm.words import tokenize_whitespace, window_hashes
from taktline.sources.folders import materialize

# Number of additional MinHash values, one byte each, that form the sort key within a bucket.
_TAIL_DEPTH = 7
_SIGNATURE_BATCH_BYTES = 1 << 19
_SIGNATURE_SCHEMA = (
    "n_shingles long, high long, low long, regions array<long>, tails array<long>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their shingle sets is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80


@dataclass(frozen=True)
class LSHForestConfig:
    """Tuning parameters for the LSH forest.

    A pair with similarity ``s`` shares no bucket with probability
    ``(1 - s ** min_depth) ** trees``, by default 3 in a million at 0.8. The other settings only
    affect performance: ``neighbours`` is the number of candidates on each side in sort order,
    ``cell_rows`` is the target number of rows per window partition, and ``broadcast_ids`` is the
    maximum number of document ids for a broadcast join.
    """

    trees: int = 32
    min_depth: int = 5
    neighbours: int = 3
    cell_rows: int = 256
    broadcast_ids: int = 2_000_000


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split on ASCII whitespace with A-Z lowercased, and text shorter than a shingle counts
    as one shingle. ``component_id`` is the smallest id in the connected component, and that
    document is kept. Rows whose text is null or has no words never match. Rows with a null id
    never match either, and are kept. Rows that share an id are treated as one document, which can
    match through any of their texts.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signatures = materialize(_compute_signatures(docs, similarity, forest))
    valid_signatures = signatures.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    deduplicated = materialize(_deduplicate_sets(valid_signatures))
    buckets = materialize(_find_shared_buckets(deduplicated))
    candidates = materialize(_find_prefix_neighbours(buckets, similarity, forest))
    candidate_docs = _filter_by_doc_ids(
        docs, materialize(buckets.select("doc_id").distinct()), forest
    )
    shingle_sets = materialize(_build_shingle_sets(candidate_docs, similarity))

    def merge_clusters(clusters: DataFrame, pairs: DataFrame) -> DataFrame:
        if (pairs := materialize(pairs)).isEmpty():
            return clusters
        edges = materialize(_verify_pairs(pairs, shingle_sets, similarity, forest))
        return (
            clusters if edges.isEmpty() else connected_components(edges.union(clusters))
        )

    initial_edges = _verify_pairs(
        materialize(_select_min_max_pairs(candidates)), shingle_sets, similarity, forest
    )
    clusters = connected_components(
        materialize(
            initial_edges.union(_exact_duplicate_edges(valid_signatures, deduplicated))
        )
    )
    clusters = merge_clusters(
        clusters, _filter_cross_cluster_pairs(candidates, clusters)
    )
    unresolved_sets = materialize(
        shingle_sets.join(
            _find_docs_in_unresolved_buckets(buckets, clusters, forest), "doc_id"
        )
    )
    if not unresolved_sets.isEmpty():
        clusters = merge_clusters(
            clusters, _generate_prefix_filter_pairs(unresolved_sets, similarity)
        )
    return _with_cluster_id(
        signatures.select("doc_id", "n_shingles"), clusters, "doc_id", "class"
    ).select(
        "doc_id",
        "n_shingles",
        F.col("class").alias("component_id"),
        F.col("class").eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def remove_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Return the rows that :func:`cluster_near_duplicates` marks as kept, with all columns."""
    duplicates = cluster_near_duplicates(docs, similarity, forest).filter(
        ~F.col("kept")
    )
    deduplicated = _filter_by_doc_ids(
        docs, materialize(duplicates), forest, "left_anti"
    )
    return deduplicated.select(*map(quoted, docs.columns))


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text, and their offsets."""
    words = tokenize_whitespace(pc.ascii_lower(texts))
    # Pad short texts with blank tokens so that they produce one shingle.
    padding = np.where(words.counts > 0, np.maximum(shingle_size - words.counts, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    n_shingles = np.maximum(words.counts + padding - shingle_size + 1, 0)
    offsets = counts_to_offsets(n_shingles)
    offset_deltas = counts_to_offsets(words.counts + padding)[:-1] - offsets[:-1]
    starts = np.arange(offsets[-1]) + np.repeat(offset_deltas, n_shingles)
    return distinct_per_group(
        mix64(window_hashes(hashes, shingle_size)[starts]), offsets
    )


def _build_shingle_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_batch(texts: pa.Array) -> list[pa.Array]:
        shingles, offsets = _hash_shingles(texts, similarity.shingle_words)
        return [lists(offsets, shingles.view(np.int64))]

    return with_arrow_columns(docs, compute_batch, "shingles array<long>", ["doc_id"])


def _compute_signatures(
    docs: DataFrame, similarity: SimilarityConfig, forest: LSHForestConfig
) -> DataFrame:
    """Compute each shingle set's size, 128-bit fingerprint, and per-tree bucket and sort keys."""
    n_hashes = forest.trees * forest.min_depth
    multipliers = (
        mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    band_starts = np.arange(forest.trees) * forest.min_depth

    def compute_batch(texts: pa.Array) -> tuple:
        shingles, offsets = _hash_shingles(texts, similarity.shingle_words)
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        hashes32 = shingles.astype(np.uint32)
        minhashes = np.zeros((len(texts), n_hashes), np.uint64)
        minhashes[non_empty] = np.transpose(
            [np.minimum.reduceat(hashes32 * m, starts) for m in multipliers]
        )

        bucket_keys = np.tile(band_starts.astype(np.uint64) << 32, (len(texts), 1))
        sort_keys = np.zeros_like(bucket_keys)
        for depth in range(forest.min_depth):
            bucket_keys = mix64(bucket_keys + minhashes[:, band_starts + depth])
        for depth in range(forest.min_depth, forest.min_depth + _TAIL_DEPTH):
            sort_keys = (
                sort_keys << 8 | minhashes[:, (band_starts + depth) % n_hashes] & 0xFF
            )
        high, low = (
            np.diff(counts_to_offsets(hashes.view(np.int64))[offsets])
            for hashes in (shingles, mix64(shingles))
        )
        key_offsets = np.arange(len(texts) + 1) * forest.trees
        key_arrays = (
            lists(key_offsets, keys.ravel().view(np.int64))
            for keys in (bucket_keys, sort_keys)
        )
        return np.diff(offsets), high, low, *key_arrays

    return with_arrow_columns(
        docs,
        compute_batch,
        _SIGNATURE_SCHEMA,
        ["doc_id"],
        batch_bytes=_SIGNATURE_BATCH_BYTES,
    )


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    """Deduplicate shingle sets by fingerprint, keeping the smallest ``doc_id``."""
    return signatures.groupBy("high", "low").agg(
        F.min("doc_id").alias("doc_id"),
        (F.count("*") > 1).alias("has_copies"),
        *(F.first(name).alias(name) for name in ("n_shingles", "regions", "tails")),
    )


def _exact_duplicate_edges(signatures: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return an edge between each exact duplicate and the smallest id with the same shingle set."""
    representatives = materialize(
        deduplicated.filter("has_copies").select("high", "low", "doc_id")
    )
    fingerprints = signatures.select("high", "low", F.col("doc_id").alias("b"))
    joined = lookup(
        fingerprints, representatives, ["high", "low"], row_id="b", how="inner"
    )
    return joined.select(F.col("doc_id").alias("a"), "b")


def _find_shared_buckets(deduplicated: DataFrame) -> DataFrame:
    """Return one row per distinct set and non-singleton bucket, with the bucket's ``size``."""
    tree_keys = F.arrays_zip(
        F.col("regions").alias("region"), F.col("tails").alias("tail")
    )
    entries = deduplicated.select("doc_id", "n_shingles", F.inline(tree_keys))
    bucket_sizes = (
        entries.groupBy("region")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    return _join_group_totals(entries, bucket_sizes)


def _find_prefix_neighbours(
    buckets: DataFrame, similarity: SimilarityConfig, forest: LSHForestConfig
) -> DataFrame:
    """Return pairs ``a < b`` that are sort-order neighbours in a tree and pass the size filter."""
    # Split a bucket one level deeper for each doubling of its size beyond cell_rows. Near-duplicates
    # still share a prefix, so salt them across window partitions with a hash that varies by tree.
    doublings = F.ceil(F.log2(F.col("size") / forest.cell_rows)).cast("int")
    depth = F.least(F.greatest(doublings, F.lit(0)), F.lit(_TAIL_DEPTH))
    prefix = F.call_function("shiftright", F.col("tail"), 8 * (_TAIL_DEPTH - depth))
    entries = buckets.withColumn("node", F.xxhash64("region", prefix))
    oversized = entries.filter(F.col("size") > forest.cell_rows).groupBy("node")
    salt_counts = oversized.agg(
        F.ceil(F.count("*") / forest.cell_rows).alias("n_cells")
    )
    salt = F.pmod(F.xxhash64("node", "doc_id"), F.coalesce("n_cells", F.lit(1)))
    window = Window.partitionBy("node", salt).orderBy(
        "tail", F.xxhash64("doc_id", "node")
    )

    doc = F.struct("doc_id", "n_shingles")
    preceding_docs = F.array(
        *(F.lag(doc, i + 1).over(window) for i in range(forest.neighbours))
    )
    # The exact prefix filter covers large buckets later, so adjacent pairs are enough for them.
    n_neighbours = F.when(F.col("size") > forest.neighbours + 1, 1).otherwise(
        forest.neighbours
    )
    set_sizes = F.col("n_shingles"), F.col("other.n_shingles")
    return (
        _join_group_totals(entries, salt_counts, "left")
        .select(
            "doc_id",
            "n_shingles",
            F.slice(preceding_docs, 1, n_neighbours).alias("before"),
        )
        .select("doc_id", "n_shingles", F.explode("before").alias("other"))
        .filter(F.col("doc_id") != F.col("other.doc_id"))
        .filter(
            100 * F.least(*set_sizes) >= similarity.percent * F.greatest(*set_sizes)
        )
        .select(*_canonical_pair("doc_id", "other.doc_id"))
        .distinct()
    )


def _select_min_max_pairs(pairs: DataFrame) -> DataFrame:
    """Keep the pairs with the smallest ``a`` for each ``b`` or the largest ``b`` for each ``a``."""
    min_pairs = pairs.groupBy("b").agg(F.min("a").alias("a"))
    return (
        pairs.groupBy("a").agg(F.max("b").alias("b")).unionByName(min_pairs).distinct()
    )


def _filter_cross_cluster_pairs(pairs: DataFrame, clusters: DataFrame) -> DataFrame:
    labelled = _with_cluster_id(
        _with_cluster_id(pairs, clusters, "a", "class_a"), clusters, "b", "class_b"
    )
    return labelled.filter(F.col("class_a") != F.col("class_b")).select("a", "b")


def _verify_pairs(
    pairs: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    forest: LSHForestConfig,
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    doc_ids = (
        pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    )
    candidate_sets = _filter_by_doc_ids(shingle_sets, doc_ids, forest)
    intersection_size = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    total_size = F.size("set_a").cast("long") + F.size("set_b")
    return (
        pairs.join(candidate_sets.toDF("a", "set_a"), "a")
        .join(candidate_sets.toDF("b", "set_b"), "b")
        .filter(
            (100 + similarity.percent) * intersection_size
            >= similarity.percent * total_size
        )
        .select("a", "b")
    )


def _find_docs_in_unresolved_buckets(
    buckets: DataFrame, clusters: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Return document and cluster ids from buckets that may have unchecked cross-cluster pairs."""
    large_buckets = buckets.filter(F.col("size") > forest.neighbours + 1).select(
        "region", "doc_id"
    )
    entries = materialize(_with_cluster_id(large_buckets, clusters, "doc_id", "class"))
    bucket_flags = entries.groupBy("region").agg(
        (F.min("class") < F.max("class")).alias("is_mixed")
    )
    return (
        _join_group_totals(entries, bucket_flags.filter("is_mixed"))
        .select("doc_id", "class")
        .distinct()
    )


def _generate_prefix_filter_pairs(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Generate all cross-cluster pairs that could match, using prefix and positional filtering.

    Each set is ordered rarest shingle first. Shingles before the first one that two sets share are
    outside their intersection, which gives an upper bound on the size of a matching set: the
    ``reach`` column (Xiao et al., 2008). Documents that merely share a passage produce no pair.
    """
    percent = similarity.percent
    size = F.col("size")
    max_match_size = F.col("reach")
    tokens = shingle_sets.select(
        "doc_id",
        "class",
        F.hash("shingles").alias("variant"),
        F.size("shingles").cast("long").alias("size"),
        "shingles",
    ).select(
        "doc_id", "class", "variant", "size", F.explode("shingles").alias("shingle")
    )
    frequencies = tokens.groupBy("shingle").agg(
        F.count("*").alias("frequency"),
        (F.min("class") < F.max("class")).alias("crosses"),
    )
    # Shingles that occur in only one cluster are treated as the rarest and can be omitted.
    set_window = Window.partitionBy("doc_id", "variant")
    frequency_window = set_window.orderBy(F.desc("frequency"), "shingle")
    suffix_length = F.dense_rank().over(frequency_window).cast("long")
    prefixes = materialize(
        _join_group_totals(tokens, frequencies.filter("crosses"))
        .withColumn("reach", F.floor(suffix_length * (100 + percent) / percent) - size)
        .filter(100 * max_match_size >= percent * size)
        .select("shingle", "doc_id", "class", "size", "reach")
    )

    # The smaller set of a pair must satisfy size <= reach. Match these sets at the cluster level
    # first, so that the members of a large cluster are never paired with each other.
    small_prefixes = prefixes.filter(size <= max_match_size).toDF(
        "shingle", "small_id", "small_class", "small_size", "small_reach"
    )
    cluster_bounds = small_prefixes.groupBy("shingle", "small_class").agg(
        F.min("small_size").alias("small_size"),
        F.max("small_reach").alias("small_reach"),
    )
    within_bounds = (F.col("small_size") <= F.least(size, max_match_size)) & (
        size <= F.col("small_reach")
    )
    return (
        _join_group_totals(prefixes, cluster_bounds)
        .filter(within_bounds & (F.col("class") != F.col("small_class")))
        .drop("small_size", "small_reach")
        .join(small_prefixes, ["shingle", "small_class"])
        .filter(within_bounds)
        .select(*_canonical_pair("doc_id", "small_id"))
        .distinct()
    )


def _canonical_pair(left_col: str, right_col: str) -> tuple[Column, Column]:
    return F.least(left_col, right_col).alias("a"), F.greatest(
        left_col, right_col
    ).alias("b")


def _join_group_totals(
    df: DataFrame, totals: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to its own aggregates on the first column of ``totals``, splitting skewed keys."""
    return lookup(df, materialize(totals), totals.columns[:1], row_id="doc_id", how=how)


def _with_cluster_id(
    df: DataFrame, clusters: DataFrame, id_col: str, output_col: str
) -> DataFrame:
    """Add the cluster id of the document in ``id_col``, defaulting to its own id if unmatched."""
    return df.join(clusters.toDF(id_col, output_col), id_col, "left").withColumn(
        output_col, F.coalesce(output_col, id_col)
    )


def _filter_by_doc_ids(
    df: DataFrame, filter_df: DataFrame, forest: LSHForestConfig, how: str = "left_semi"
) -> DataFrame:
    """Filter wide rows by ``doc_id``, broadcasting small id lists to avoid a shuffle."""
    ids = filter_df.select("doc_id")
    should_broadcast = ids.count() <= forest.broadcast_ids
    return df.join(F.broadcast(ids) if should_broadcast else ids, "doc_id", how)
