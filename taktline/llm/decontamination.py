"""Detect benchmark passages in training documents, tolerating word substitutions.

Spaced seeds (Ma, Tromp and Li, 2002) hash selected words in a short window and ignore the others.
Document seeds are looked up in a broadcast index of benchmark seeds, and each hit is verified by
aligning the benchmark item with the document at that position.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.functions.frames import union_all
from taktline.functions.joins import lookup
from taktline.llm.arrays import (
    HashIndex,
    slice_by_size,
    group_ids_and_positions,
    counts_to_offsets,
    group_ids,
    run_starts,
)
from taktline.llm.batches import (
    with_arrow_columns,
    filter_by_text,
    lists,
    to_struct_array,
)
from taktline.llm.expressions import get_passthrough_columns, quoted
from taktline.llm.words import WordSpans, masked_hashes, tokenize_normalized
from taktline.sources.folders import materialize

# A 1 marks a hashed word. At least one mask hits any 13-word passage with two substitutions.
SEED_MASKS = ("11111", "1110101", "11011001")
_OVERLAPS = "benchmark_overlaps"
_SCHEMA = f"""{_OVERLAPS} array<struct<
    item_id: long, first_word: long, n_words: long, n_matched: long, item_share: double>>"""
_WORK_PER_STEP = 1 << 20


@dataclass(frozen=True)
class MatchConfig:
    """Scoring parameters and thresholds for detecting benchmark overlaps.

    In an alignment, each matching word scores ``match_gain`` and each mismatch costs 1. The
    highest-scoring segment is an overlap if it matches at least ``min_matched`` words or
    ``min_item_share`` of the item's words. Items shorter than ``min_item_words`` are ignored
    because they are too common to indicate contamination.
    """

    masks: Sequence[str] = SEED_MASKS
    match_gain: int = 2
    min_matched: int = 11
    min_item_share: float = 0.8
    min_item_words: int = 5


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    keep: Sequence[str] | None = None,
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``benchmark_overlaps``: the document's best overlap per item, sorted by ``item_id``.

    An overlap spans ``n_words`` from the zero-based ``first_word``. Of these, ``n_matched`` match,
    which is the fraction ``item_share`` of the item. Ties go to the earliest overlap. Case and
    punctuation are ignored. Null and empty texts never match, on either side. Items with duplicate
    text are reported under their smallest id, which is null if none of them has one.

    Each index holds about ``index_bytes`` of benchmark text, which bounds the broadcast size. A
    larger benchmark is sharded across several indexes. The documents are then scanned once per
    shard, and only the overlaps are materialized between scans.
    """
    items = benchmark.groupBy("text").agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    total_bytes = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_shards = math.ceil(total_bytes / index_bytes)
    shards = (
        items.filter(F.pmod(F.hash("text"), n_shards) == shard_id)
        for shard_id in range(n_shards)
    )
    indexes = (_SeedIndex(shard.toArrow(), config) for shard in shards)
    if n_shards == 1:
        result_df = with_arrow_columns(docs, next(indexes).overlaps, _SCHEMA, keep)
    else:
        result_df = _search_indexes_sequentially(
            docs, indexes, get_passthrough_columns(docs, keep, [_OVERLAPS])
        )
    return result_df.withColumn(_OVERLAPS, F.sort_array(_OVERLAPS))


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all columns."""
    is_clean = F.size(_OVERLAPS) == 0
    return filter_by_text(
        docs, lambda df: find_benchmark_overlaps(df, benchmark, config).filter(is_clean)
    )


def _search_indexes_sequentially(
    docs: DataFrame, indexes: Iterable[_SeedIndex], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Search each index in turn, then join the overlaps back to the documents on text digest."""
    digest = F.sha2("text", 256).alias("digest")

    def search_index(index: _SeedIndex) -> DataFrame:
        hits_df = with_arrow_columns(
            docs.select(digest, "text"), index.overlaps, _SCHEMA, ["digest"]
        )
        return materialize(
            hits_df.select("digest", F.explode(_OVERLAPS).alias("hit")).distinct()
        )

    hits_by_digest = union_all(map(search_index, indexes)).groupBy("digest")
    overlaps_df = materialize(hits_by_digest.agg(F.collect_list("hit").alias("hits")))
    keyed_df = docs.select(
        digest, F.struct(*map(quoted, passthrough_cols), F.lit(0)).alias("kept")
    )
    return lookup(
        keyed_df, overlaps_df, ["digest"], row_id=F.spark_partition_id()
    ).select(
        *(F.col("kept")[name].alias(name) for name in passthrough_cols),
        F.coalesce("hits", F.array()).alias(_OVERLAPS),
    )


class _SeedIndex:
    """Per-mask inverted index from seed hashes to word positions in the benchmark."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        words = tokenize_normalized(items["text"].combine_chunks())
        self._matching = config
        self._item_ids = items["item_id"].combine_chunks()
        self._hashes = words.hashes()
        self._offsets = words.offsets
        is_indexable = np.repeat(words.counts >= config.min_item_words, words.counts)
        self._seeds = []
        for mask in config.masks:
            positions = words.window_starts(len(mask))
            positions = positions[is_indexable[positions]].astype(np.int32)
            seeds = masked_hashes(self._hashes, mask)[positions]
            order = np.argsort(seeds)
            posting_starts = run_starts(seeds[order])
            posting_offsets = np.append(posting_starts, len(order)).astype(np.int32)
            self._seeds.append(
                (
                    HashIndex(seeds[order][posting_starts]),
                    posting_offsets,
                    positions[order],
                )
            )

    def overlaps(self, texts: pa.Array) -> list[pa.Array]:
        words = tokenize_normalized(texts)
        hashes = words.hashes()
        best = np.zeros((5, 0), np.int64)
        for alignments in self._alignments(words, hashes):
            for chunk in slice_by_size(
                np.diff(self._offsets)[alignments[1]], _WORK_PER_STEP
            ):
                best = np.hstack(
                    [best, self._verified(words, hashes, *alignments[:, chunk])]
                )
                doc_idx, item_idx, first_word, _, n_matched = best
                order = np.lexsort((first_word, -n_matched, item_idx, doc_idx))
                best = best[:, order[run_starts(doc_idx[order], item_idx[order])]]
        doc_idx, item_idx, first_word, n_words, n_matched = best
        overlap_structs = to_struct_array(
            item_id=self._item_ids.take(item_idx),
            first_word=first_word - words.offsets[doc_idx],
            n_words=n_words,
            n_matched=n_matched,
            item_share=n_matched / np.diff(self._offsets)[item_idx],
        )
        return [
            lists(np.searchsorted(doc_idx, np.arange(len(texts) + 1)), overlap_structs)
        ]

    def _alignments(self, words: WordSpans, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield chunks of candidate alignments as (document, item, shift) arrays.

        The shift is the offset from a document word's position to that of the aligned item word.
        """
        word_to_doc = group_ids(words.counts)
        for mask, (index, posting_offsets, positions) in zip(
            self._matching.masks, self._seeds
        ):
            hits, seeds = index.find(masked_hashes(hashes, mask))
            is_within_doc = word_to_doc[hits] == word_to_doc[hits + len(mask) - 1]
            hits = hits[is_within_doc]
            seeds = seeds[is_within_doc]
            n_postings = posting_offsets[seeds + 1] - posting_offsets[seeds]
            for chunk in slice_by_size(n_postings, _WORK_PER_STEP):
                hit_idx, posting_idx = group_ids_and_positions(n_postings[chunk])
                doc_pos = hits[chunk][hit_idx]
                item_pos = positions[
                    posting_offsets[seeds[chunk]][hit_idx] + posting_idx
                ]
                item_idx = np.searchsorted(self._offsets, item_pos, "right") - 1
                candidates = np.stack(
                    [word_to_doc[doc_pos], item_idx, item_pos - doc_pos]
                )
                candidates = candidates[:, np.lexsort(candidates)]
                yield candidates[:, run_starts(*candidates)]

    def _verified(
        self,
        words: WordSpans,
        hashes: np.ndarray,
        doc_idx: np.ndarray,
        item_idx: np.ndarray,
        shift: np.ndarray,
    ) -> np.ndarray:
        """Return (document, item, first word, length, match count) for qualifying alignments."""
        config = self._matching
        starts = np.maximum(words.offsets[doc_idx], self._offsets[item_idx] - shift)
        lengths = (
            np.minimum(words.offsets[doc_idx + 1], self._offsets[item_idx + 1] - shift)
            - starts
        )
        alignment_idx, positions = group_ids_and_positions(lengths)
        is_match = (
            hashes[starts[alignment_idx] + positions]
            == self._hashes[(starts + shift)[alignment_idx] + positions]
        )
        first, last = _find_max_sum_segments(
            np.where(is_match, config.match_gain, -1), lengths
        )
        n_matched = (
            counts_to_offsets(is_match)[last + 1] - counts_to_offsets(is_match)[first]
        )
        threshold = np.minimum(
            config.min_matched, config.min_item_share * np.diff(self._offsets)[item_idx]
        )
        segments = np.stack(
            [doc_idx, item_idx, starts + positions[first], last + 1 - first, n_matched]
        )
        return segments[:, n_matched >= threshold]


def _find_max_sum_segments(
    scores: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index (inclusive) of each group's maximum-sum subarray.

    On ties, the subarray is extended as far as possible.
    """
    group_idx = group_ids(lengths)
    starts = counts_to_offsets(lengths)[:-1]
    positions = np.arange(len(scores))
    # Offset each group below all earlier prefix sums, so one running minimum covers all groups.
    prefix_sums = np.cumsum(scores) - scores - group_idx * (np.abs(scores).sum() + 1)
    running_min = np.minimum.accumulate(prefix_sums)
    sums = prefix_sums + scores - running_min
    is_best = sums == np.maximum.reduceat(sums, starts)[group_idx]
    last = np.maximum.reduceat(np.where(is_best, positions, 0), starts)
    new_min_positions = run_starts(running_min)
    return (
        new_min_positions[np.searchsorted(new_min_positions, last, "right") - 1],
        last,
    )
