"""Substring deduplication with a count-min sketch as a prefilter.

Documents are hash-partitioned into blocks of a few megabytes. Three passes reuse that shuffle:

1. Each block builds a sketch of its word windows. The sketch is sharded, and the shard count scales
   with the corpus, so it never saturates or has to fit in one task. Each shard merges the block
   sketches and returns the candidate duplicates per block. There are no false negatives.
2. Only candidate windows get a 128-bit fingerprint and are grouped to find their first occurrence.
3. Each block removes its candidate windows, except for those first occurrences.

Windows are deduplicated within each block first, so frequent passages do not cause task skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.llm.arrays import (
    HashIndex,
    group_ids_and_positions,
    mix64,
    counts_to_offsets,
    run_starts,
)
from taktline.llm.batches import to_binary_array
from taktline.llm.expressions import text_or_empty
from taktline.llm.words import WordSpans, tokenize_whitespace, window_hashes

_BLOCKS_PER_SHARD = 4
_SKETCH_DEPTH = 3
# With 8 counters per window in each sketch row, the false positive rate is below 0.2%.
_COUNTERS_PER_WINDOW = 8
# A block's sketch is sparse, so it is serialized as the sorted keys that determine its counters.
# Keys are delta-encoded and split into byte planes; the high planes compress to almost nothing.
_KEY_BITS = 29
_GAP_BYTES = [f"gap_byte_{byte_index}" for byte_index in range(4)]
_SKETCH_SCHEMA = ", ".join(
    ["shard int", "block int", *(f"{name} binary" for name in _GAP_BYTES)]
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, block_bytes: int = 2 << 20
) -> DataFrame:
    """Remove all words covered by a sequence of ``window`` words that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start position. Words are split on ASCII
    whitespace and compared without normalization, and duplicates are detected on the original
    input. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, in which each remaining word
    is separated from the next by the first whitespace character that originally followed it.

    Null text has no words. Rows with the same ID are treated as separate documents, ordered by
    text. Rows with a null ID are excluded from matching: they neither lose words nor cause removals.
    """
    total_bytes = (
        docs.agg(
            F.sum(F.octet_length(text_or_empty()) + F.lit(8).cast("long"))
        ).first()[0]
        or 0
    )
    n_blocks = max(1, math.ceil(total_bytes / block_bytes))
    passes = _DedupPasses(window, math.ceil(n_blocks / _BLOCKS_PER_SHARD))

    def assign_blocks() -> DataFrame:
        doc_id = F.col("doc_id").cast("long")
        block_id = F.pmod(
            F.xxhash64(F.coalesce(doc_id, F.xxhash64("text"))), n_blocks
        ).cast("int")
        return docs.select(
            block_id.alias("block"),
            doc_id.alias("doc_id"),
            text_or_empty().alias("text"),
        )

    candidates = (
        assign_blocks()
        .groupBy("block")
        .applyInArrow(lambda block: passes.sketch(block), _SKETCH_SCHEMA)
        .groupBy("shard")
        .applyInArrow(estimate_repeats, "shard int, block int, marks binary")
    )
    first_occurrences = (
        assign_blocks()
        .groupBy("block")
        .cogroup(candidates.groupBy("block"))
        .applyInArrow(
            lambda block, bitmaps: passes.fingerprint(block, bitmaps),
            "high long, low long, doc_id long, block int, start int",
        )
        .groupBy("high", "low")
        .agg(
            F.min_by("block", "doc_id").alias("block"),
            F.min_by("start", "doc_id").alias("start"),
        )
    )
    matches = candidates.unionByName(
        first_occurrences.select("block", "start"), allowMissingColumns=True
    )
    return (
        assign_blocks()
        .groupBy("block")
        .cogroup(matches.groupBy("block"))
        .applyInArrow(
            lambda block, block_matches: passes.cut(block, block_matches),
            "doc_id long, n_words long, n_removed long, text string",
        )
    )


def estimate_repeats(sketches: pa.Table) -> pa.Table:
    """Merge one shard's sketches and return per-block bitmaps of keys with estimated count >= 2."""
    deltas = (
        np.column_stack([_flatten_bytes(sketches[name]) for name in _GAP_BYTES])
        .view("<u4")
        .ravel()
    )
    key_counts = pc.binary_length(sketches[_GAP_BYTES[0]]).to_numpy()
    (sketch_indices, positions), prefix_sums = group_ids_and_positions(
        key_counts
    ), counts_to_offsets(deltas)
    keys = prefix_sums[1:] - prefix_sums[counts_to_offsets(key_counts)[sketch_indices]]
    width = 1 << (_COUNTERS_PER_WINDOW * len(keys) - 1).bit_length()
    is_candidate = np.ones(len(keys), bool)
    for row in range(_SKETCH_DEPTH):
        buckets = (mix64(keys.astype(np.uint64) + (row << 32)) & (width - 1)).astype(
            np.uint32
        )
        sorted_buckets = np.sort(buckets)
        # Counters saturate at 2, the only threshold the estimate is compared against.
        counters = np.zeros(width, np.uint8)
        counters[sorted_buckets] = 1
        counters[sorted_buckets[1:][sorted_buckets[1:] == sorted_buckets[:-1]]] = 2
        is_candidate &= counters[buckets] == 2
    byte_offsets = counts_to_offsets(-(-key_counts // 8))
    bits = np.zeros(8 * byte_offsets[-1], bool)
    bits[8 * byte_offsets[sketch_indices] + positions] = is_candidate
    packed_bits = to_binary_array(byte_offsets, np.packbits(bits))
    bitmaps = sketches.select(["shard", "block"]).append_column("marks", packed_bits)
    return bitmaps.take(np.unique(sketch_indices[is_candidate]))


def _flatten_bytes(values: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8)


class _DocumentBlock:
    """A block of documents in deterministic order, with a hash for each word window."""

    def __init__(self, docs: pa.Table, window: int, n_shards: int):
        self.docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.words = tokenize_whitespace(self.docs["text"].combine_chunks())
        self.word_hashes = self.words.hashes()
        starts = self.words.window_starts(window)
        # Exclude rows with a null ID, which sort last.
        self.starts = starts[
            starts < self.words.offsets[len(docs) - docs["doc_id"].null_count]
        ]
        self.hashes = mix64(window_hashes(self.word_hashes, window)[self.starts])
        self._keys = (self.hashes >> 32) % n_shards << _KEY_BITS | self.hashes % (
            1 << _KEY_BITS
        )
        # Sort the shard-prefixed keys and keep at most two copies of each.
        sorted_keys = np.sort(self._keys)
        self.sketch = np.concatenate(
            [sorted_keys[:2], sorted_keys[2:][sorted_keys[2:] != sorted_keys[:-2]]]
        )

    def suspected(self, bitmaps: pa.Table) -> np.ndarray:
        """Return the indices of windows flagged as candidate duplicates in the shard bitmaps."""
        bitmaps = bitmaps.select(["shard", "marks"]).drop_null()
        bit_offsets = 8 * counts_to_offsets(
            pc.binary_length(bitmaps["marks"]).to_numpy()
        )
        set_bits = np.flatnonzero(np.unpackbits(_flatten_bytes(bitmaps["marks"])))
        rows = np.searchsorted(bit_offsets, set_bits, "right") - 1
        shard_starts = np.searchsorted(
            self.sketch >> _KEY_BITS, bitmaps["shard"].to_numpy()
        )
        keys = np.sort(self.sketch[shard_starts[rows] + set_bits - bit_offsets[rows]])
        return HashIndex(keys[run_starts(keys)]).find(self._keys)[0]

    def number(self, n_rows: int) -> pa.Array:
        return pa.repeat(self.docs["block"][0], n_rows)


@dataclass(frozen=True)
class _DedupPasses:
    window: int
    n_shards: int

    def sketch(self, docs: pa.Table) -> pa.Table:
        """Build a block's sketch, with one row per shard."""
        block = _DocumentBlock(docs, self.window, self.n_shards)
        shards, keys = np.divmod(block.sketch.view(np.int64), 1 << _KEY_BITS)
        starts = run_starts(shards)
        deltas = np.diff(keys, prepend=0)
        deltas[starts] = keys[starts]
        offsets = np.append(starts, len(keys))
        byte_planes = deltas.astype("<u4").view(np.uint8).reshape(-1, 4).T
        return pa.table(
            {
                "shard": shards[starts].astype(np.int32),
                "block": block.number(len(starts)),
            }
            | {
                name: to_binary_array(offsets, plane.copy())
                for name, plane in zip(_GAP_BYTES, byte_planes)
            }
        )

    def fingerprint(self, docs: pa.Table, bitmaps: pa.Table) -> pa.Table:
        """Return each candidate window's fingerprint and first occurrence within the block."""
        block = _DocumentBlock(docs, self.window, self.n_shards)
        candidates = block.suspected(bitmaps)
        starts = block.starts[candidates]
        high = block.hashes[candidates]
        low = window_hashes(mix64(block.word_hashes), self.window)[starts]
        order = np.lexsort((low, high))
        first_indices = np.sort(order[run_starts(high[order], low[order])])
        rows = np.searchsorted(block.words.offsets, starts[first_indices], "right") - 1
        return pa.table(
            {
                "high": high[first_indices].view(np.int64),
                "low": low[first_indices].view(np.int64),
                "doc_id": block.docs["doc_id"].take(rows),
                "block": block.number(len(first_indices)),
                "start": starts[first_indices].astype(np.int32),
            }
        )

    def cut(self, docs: pa.Table, matches: pa.Table) -> pa.Table:
        """Remove candidate windows from the block's documents, except for first occurrences."""
        block = _DocumentBlock(docs, self.window, self.n_shards)
        is_duplicate_start = np.zeros(len(block.word_hashes), bool)
        is_duplicate_start[block.starts[block.suspected(matches)]] = True
        is_duplicate_start[matches["start"].drop_null().to_numpy()] = False
        prefix_sums = np.concatenate(
            [np.zeros(self.window, np.int64), np.cumsum(is_duplicate_start)]
        )
        keep_mask = prefix_sums[self.window :] == prefix_sums[: -self.window]
        n_retained = np.diff(counts_to_offsets(keep_mask)[block.words.offsets])
        return pa.table(
            {
                "doc_id": block.docs["doc_id"],
                "n_words": block.words.counts,
                "n_removed": block.words.counts - n_retained,
                "text": _rebuild_texts(block.words, keep_mask),
            }
        )


def _rebuild_texts(words: WordSpans, keep_mask: np.ndarray) -> pa.Array:
    """Join each text's retained words using the whitespace character that followed each word."""
    starts = words.starts[keep_mask]
    sizes = words.lengths[keep_mask] + 1
    run_lengths = np.diff(np.column_stack([starts, starts + sizes]).ravel(), prepend=0)
    byte_mask = np.repeat(np.tile([False, True], len(starts)), run_lengths)
    data = np.frombuffer(words.data, np.uint8, len(byte_mask))[byte_mask].tobytes()
    offsets = counts_to_offsets(sizes)[
        counts_to_offsets(keep_mask)[words.offsets]
    ].tolist()
    return pa.array(
        [data[start:end][:-1] for start, end in zip(offsets, offsets[1:])], pa.string()
    )
