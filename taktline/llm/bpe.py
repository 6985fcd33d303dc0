"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Documents are packed into batches with dictionary-encoded words. Spark applies the merges to each
distinct word in rank order, looking pairs up in a literal rank map, and then reassembles every
document from its encoded words. There is no shuffle, and memory is bounded by the batch size.
"""

from __future__ import annotations

import base64
import itertools
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from taktline.llm.arrays import counts_to_offsets
from taktline.llm.batches import (
    BATCH_BYTES,
    to_binary_array,
    lists,
    map_text_batches,
    to_struct_array,
    set_conf_if_unset,
    split_text_batches,
)
from taktline.llm.expressions import (
    get_passthrough_columns,
    nested_literal,
    let,
    quoted,
    text_or_empty,
)
from taktline.llm.vocabulary import SPLIT_PATTERN, Vocabulary

# Spark map lookups are linear scans, so the rank map is hashed into many small buckets.
_BUCKET_BITS = 14
_FIRST_SYMBOL, _SYMBOL_BYTES = 0x10000, 4
_SEGMENTS_PER_STEP = 10_000
_LONG_WORD_BYTES = 48
_PLAN_TEXT_LIMIT = 200_000


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] | None = None,
    batch_bytes: int = 32 << 20,
) -> DataFrame:
    """Tokenize the full text into a ``token_ids`` column, without special tokens.

    Null or empty text yields an empty array, and duplicate rows get identical ids. Each distinct
    word is encoded once per batch of ``batch_bytes``, so larger batches trade memory for speed.
    """
    # Spark retains the plan string of every executed query, which would include the full rank map.
    set_conf_if_unset(
        docs.sparkSession, "spark.sql.maxPlanStringLength", _PLAN_TEXT_LIMIT
    )
    passthrough_cols = get_passthrough_columns(docs, keep, ["token_ids"])
    alias_to_name = {f"kept_{i}": name for i, name in enumerate(passthrough_cols)}
    input_df = docs.select(
        *(quoted(name).alias(alias) for alias, name in alias_to_name.items()),
        text_or_empty().alias("text"),
    )
    doc_schema = StructType(input_df.schema.fields[:-1]).add(
        "word_numbers", ArrayType(IntegerType())
    )
    schema = StructType.fromDDL("words array<binary>").add(
        "documents", ArrayType(doc_schema)
    )
    packed_df = map_text_batches(
        input_df,
        partial(_pack_batches, _mergeable_byte_pairs(vocabulary), batch_bytes),
        schema,
    )

    def assemble_documents(word_token_ids: Column) -> Column:
        def build_row(doc: Column) -> Column:
            token_ids = F.flatten(
                F.transform(
                    doc["word_numbers"], lambda word_id: word_token_ids[word_id]
                )
            )
            passthrough_fields = [
                doc[alias].alias(name) for alias, name in alias_to_name.items()
            ]
            return F.struct(*passthrough_fields, token_ids.alias("token_ids"))

        return F.transform("documents", build_row)

    encoded_words = F.transform("words", lambda word: encode_word(word, vocabulary))
    return packed_df.select(F.inline(let(encoded_words, assemble_documents)))


def encode_word(word: Column, vocabulary: Vocabulary) -> Column:
    """Encode a word's bytes as token ids by repeatedly applying the lowest-ranked merge.

    The accumulator stores the tokens as a string with one four-byte symbol each. A pair can then be
    extracted by offset, and ``replace`` merges all its occurrences at once, from left to right.
    """
    rank_map = _build_merge_rank_map(vocabulary)
    ranks = vocabulary.ranks()

    def make_state(tokens: Column, is_final: bool) -> Column:
        return F.struct(tokens.alias("tokens"), F.lit(is_final).alias("is_final"))

    def lookup_merge(pair: Column) -> Column:
        return rank_map[F.shiftright(F.crc32(pair), 32 - _BUCKET_BITS)][pair]

    def merge_best_pair(state: Column, _: Column) -> Column:
        tokens = state["tokens"]

        def apply_merge(merge: Column) -> Column:
            symbol = F.substring(merge, 1, 1)
            pair = F.substring(merge, 2, 2)
            merged = F.replace(tokens.cast("string"), pair, symbol).cast("binary")
            return F.when(merge.isNull(), make_state(tokens, True)).otherwise(
                make_state(merged, False)
            )

        positions = F.sequence(F.lit(1), F.length(tokens), F.lit(_SYMBOL_BYTES))
        pairs = F.transform(
            positions, lambda pos: F.substring(tokens, pos, 2 * _SYMBOL_BYTES)
        )
        best_merge = F.array_min(F.transform(pairs, lookup_merge))
        return F.when(state["is_final"], state).otherwise(let(best_merge, apply_merge))

    def to_token_ids(final_state: Column) -> Column:
        symbols = F.split(final_state["tokens"].cast("string"), "")
        return F.transform(symbols, lambda symbol: F.ascii(symbol) - _FIRST_SYMBOL)

    all_bytes = bytes(range(256))
    byte_symbols = _ids_to_symbols(*(ranks[bytes([value])] for value in all_bytes))
    initial_tokens = F.translate(
        F.decode(word, "ISO-8859-1"), all_bytes.decode("latin-1"), byte_symbols
    )
    steps = F.array_repeat(F.lit(0), F.length(word) - 1)
    return F.aggregate(
        steps,
        make_state(initial_tokens.cast("binary"), False),
        merge_best_pair,
        to_token_ids,
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Null yields null; an unknown id raises an error."""
    encoded = [base64.b64encode(piece).decode() for piece in vocabulary.pieces]
    # These casts preserve the raw bytes, even when a piece ends inside a multi-byte character.
    pieces = nested_literal(encoded, "array<binary>").cast("array<string>")
    return F.array_join(
        F.transform(token_ids, lambda token_id: pieces[token_id]), ""
    ).cast("binary")


def _ids_to_symbols(*ids: int) -> str:
    return "".join(chr(_FIRST_SYMBOL + token_id) for token_id in ids)


def _build_merge_rank_map(vocabulary: Vocabulary) -> Column:
    """Map each mergeable pair to its merged symbol followed by the pair, so values sort by rank."""
    buckets = [{} for _ in range(1 << _BUCKET_BITS)]
    for merge in vocabulary.merges():
        symbols = _ids_to_symbols(*merge)
        buckets[zlib.crc32(symbols[1:].encode()) >> 32 - _BUCKET_BITS][
            symbols[1:]
        ] = symbols
    return nested_literal(buckets, "array<map<string, string>>").cast(
        "array<map<binary, string>>"
    )


def _mergeable_byte_pairs(vocabulary: Vocabulary) -> np.ndarray:
    """Return a 256x256 mask of the byte pairs that are adjacent in at least one token."""
    joinable = np.zeros((256, 256), bool)
    for pair in {
        pair for piece in vocabulary.pieces for pair in itertools.pairwise(piece)
    }:
        joinable[pair] = True
    return joinable


def _pack_batches(
    joinable: np.ndarray, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one packed row for roughly every ``limit`` bytes of documents."""
    buffered_batches, buffered_bytes = [], 0
    for batch in split_text_batches(batches, min(limit, BATCH_BYTES)):
        buffered_batches.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= limit:
            yield _pack_into_row(buffered_batches, joinable)
            buffered_batches, buffered_bytes = [], 0
    if buffered_batches:
        yield _pack_into_row(buffered_batches, joinable)


def _pack_into_row(
    batches: Sequence[pa.RecordBatch], joinable: np.ndarray
) -> pa.RecordBatch:
    """Pack batches into one row: a dictionary of words, and the documents as indices into it."""
    segments, segment_ids_by_batch = _dictionary_encode(
        _split_into_segments(batch["text"]) for batch in batches
    )
    chunk_starts = range(0, len(segments) + 1, _SEGMENTS_PER_STEP)
    chunks = (segments.slice(start, _SEGMENTS_PER_STEP) for start in chunk_starts)
    words, word_ids_by_segment = _dictionary_encode(
        _split_long_words(_pretokenize(chunk), joinable) for chunk in chunks
    )
    word_ids_by_segment = pa.concat_arrays(word_ids_by_segment)
    documents = []
    for batch in batches:
        doc_segment_ids = segment_ids_by_batch.pop(0)
        segment_word_ids = word_ids_by_segment.take(doc_segment_ids.values)
        doc_word_ids = lists(
            segment_word_ids.offsets.take(doc_segment_ids.offsets),
            segment_word_ids.values,
        )
        passthrough_fields = {name: batch[name] for name in batch.column_names[:-1]}
        documents.append(
            to_struct_array(**passthrough_fields, word_numbers=doc_word_ids)
        )
    columns = words, pa.concat_arrays(documents)
    return pa.record_batch(
        [lists([0, len(c)], c) for c in columns], ["words", "documents"]
    )


def _dictionary_encode(
    chunks: Iterable[pa.ListArray],
) -> tuple[pa.Array, list[pa.ListArray]]:
    """Return a shared dictionary of distinct values, and the lists encoded as indices into it."""
    offsets, values = zip(*((chunk.offsets, chunk.values) for chunk in chunks))
    encoded = pa.chunked_array(values).dictionary_encode().combine_chunks()
    del values
    pa.default_memory_pool().release_unused()
    chunk_bounds = counts_to_offsets(
        [list_offsets[-1].as_py() for list_offsets in offsets]
    )
    indices = (
        encoded.indices[start:end] for start, end in itertools.pairwise(chunk_bounds)
    )
    return encoded.dictionary, list(map(lists, offsets, indices))


def _pretokenize(segments: pa.Array) -> pa.ListArray:
    split = regex.compile(SPLIT_PATTERN).findall
    return pa.array(
        map(split, segments.cast(pa.string()).to_numpy(False)), pa.list_(pa.binary())
    )


def _split_long_words(words: pa.ListArray, joinable: np.ndarray) -> pa.ListArray:
    """Split long words between bytes that can never merge, which leaves their token ids unchanged.

    Encoding scans a word once per distinct merge applied, so text without whitespace would
    otherwise take quadratic time.
    """
    data, word_offsets = _flatten_bytes(words.values)
    lengths = np.diff(word_offsets)
    is_in_long_word = np.repeat(lengths > _LONG_WORD_BYTES, lengths)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_in_long_word[1:] & ~joinable[data[:-1], data[1:]]
    is_boundary[word_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return lists(
        np.searchsorted(boundaries, word_offsets[words.offsets]),
        to_binary_array(boundaries, data),
    )


def _split_into_segments(texts: pa.Array) -> pa.ListArray:
    """Split each text before every space adjacent to a visible ASCII character, without copying.

    The split pattern always starts a word there, so it only needs to run on distinct segments.
    """
    data, text_starts = _flatten_bytes(texts)
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    return lists(
        np.searchsorted(boundaries, text_starts), to_binary_array(boundaries, data)
    )


def _flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' concatenated bytes, along with their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
