"""Token counts per field or section, without tokenizing each section separately.

Encoding a section in isolation changes the tokens at its boundaries, so the counts would not sum
to the document total. Instead, each document is encoded once, and its tokens are mapped to
character spans and range-joined with the section intervals.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from itertools import chain, cycle
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.llm.arrays import (
    group_ids_and_positions,
    counts_to_offsets,
    group_ids,
    run_starts,
)
from taktline.llm.batches import with_arrow_columns, lists, to_struct_array
from taktline.llm.expressions import let, prefix_scan, text_or_empty
from taktline.llm.vocabulary import SPLIT_PATTERN, Vocabulary

AttributionRule = Literal["majority", "first", "proportional"]

_SCHEMA = """n_tokens long, n_crossing long, n_unassigned long, sections array<struct<
    name: string, start: long, end: long, n_tokens: double, n_crossing: long>>"""
# The native pre-tokenizer backtracks over whitespace runs and fails on very long ones.
_LONG_WHITESPACE_PATTERN = regex.compile(r"(?<!\s)(\s{10000,}(?!\S))")
_MAX_SAFE_CHARACTERS = 500_000


def line_sections() -> Column:
    """Return one section per line of ``text``, including its line break. Empty text has none."""

    def build_sections(offsets: Column) -> Column:
        def build_section(end: Column, i: Column) -> Column:
            name = F.concat(F.lit("line "), i + 1)
            return F.struct(
                name.alias("name"), offsets[i].alias("start"), end.alias("end")
            )

        return F.transform(F.slice(offsets, 2, F.size(offsets)), build_section)

    lines = F.regexp_extract_all(text_or_empty(), F.lit(r"[^\n]++\n?|\n"), 0)
    lengths = F.transform(lines, lambda line: F.length(line))
    return let(
        prefix_scan(lengths, lambda total, length: total + length), build_sections
    )


def attribute_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sections: Column,
    rule: AttributionRule = "majority",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Count each document's tokens and attribute them to its ``sections``.

    Sections are an array of ``name``, ``start`` and ``end`` (zero-based code points, end exclusive)
    and may be unordered, overlap or leave gaps. A token spans every character it contains a byte
    of. A token that overlaps multiple sections is *crossing* and is attributed by ``rule``:

    - ``majority``: to the section with the largest character overlap, breaking ties by list order;
    - ``first``: to the first overlapping section in list order;
    - ``proportional``: to each section, in proportion to its character overlap.

    Adds ``n_tokens``, ``n_crossing``, ``n_unassigned`` (tokens in no section) and ``sections`` with
    per-section ``n_tokens`` and ``n_crossing``. Section and unassigned token counts sum to the
    document total. Null or empty texts and sections with a null bound have no tokens.
    """
    if rule not in get_args(AttributionRule):
        raise ValueError(f"rule must be one of {get_args(AttributionRule)}")
    tokenizer = _Tokenizer(vocabulary)

    def count_batch_tokens(texts: pa.Array, section_lists: pa.ListArray) -> tuple:
        texts = texts.fill_null("").to_pylist()
        starts, ends, n_tokens = tokenizer.spans(texts)
        n_sections = pc.list_value_length(section_lists).fill_null(0).to_numpy()
        flat_sections = section_lists.flatten()
        text_offsets = counts_to_offsets(list(map(len, texts)))
        doc_indices = group_ids(n_sections)
        section_starts, section_ends = (
            text_offsets[doc_indices]
            + np.clip(bound.to_numpy(), 0, np.diff(text_offsets)[doc_indices])
            for bound in (
                pc.struct_field(flat_sections, "start").fill_null(text_offsets[-1]),
                pc.struct_field(flat_sections, "end").fill_null(0),
            )
        )

        first_tokens = np.searchsorted(ends, section_starts, "right")
        section_indices, positions = group_ids_and_positions(
            np.where(
                section_starts < section_ends,
                np.searchsorted(starts, section_ends) - first_tokens,
                0,
            )
        )
        token_indices = first_tokens[section_indices] + positions
        sections_per_token = np.bincount(token_indices, minlength=len(starts))
        is_crossing = sections_per_token[token_indices] > 1
        n_non_crossing = np.bincount(
            section_indices[~is_crossing], minlength=len(flat_sections)
        )
        token_indices = token_indices[is_crossing]
        section_indices = section_indices[is_crossing]
        overlap = np.minimum(
            ends[token_indices], section_ends[section_indices]
        ) - np.maximum(starts[token_indices], section_starts[section_indices])

        section_counts = to_struct_array(
            **{
                name: pc.struct_field(flat_sections, name)
                for name in ("name", "start", "end")
            },
            n_tokens=n_non_crossing
            + np.bincount(
                section_indices,
                _compute_token_shares(token_indices, overlap, rule),
                len(flat_sections),
            ),
            n_crossing=np.bincount(section_indices, minlength=len(flat_sections)),
        )
        n_crossing, n_unassigned = (
            np.diff(np.searchsorted(np.flatnonzero(mask), counts_to_offsets(n_tokens)))
            for mask in (sections_per_token > 1, sections_per_token == 0)
        )
        return (
            n_tokens,
            n_crossing,
            n_unassigned,
            lists(counts_to_offsets(n_sections), section_counts),
        )

    return with_arrow_columns(
        docs.withColumn("sections", sections),
        count_batch_tokens,
        _SCHEMA,
        keep,
        inputs=("text", "sections"),
    )


def _compute_token_shares(
    token_indices: np.ndarray, overlap: np.ndarray, rule: AttributionRule
) -> np.ndarray:
    """Return the share attributed to each (crossing token, section) pair, in section list order."""
    if rule == "proportional":
        return overlap / np.bincount(token_indices, overlap)[token_indices]
    order = np.lexsort(
        (-overlap, token_indices) if rule == "majority" else (token_indices,)
    )
    shares = np.zeros(len(token_indices))
    shares[order[run_starts(token_indices[order])]] = 1
    return shares


class _Tokenizer:
    """Encodes texts with tiktoken, which is initialized once per task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        # Track how many UTF-8 characters start in each token and whether it starts mid-character.
        continuation_masks = [
            [byte & 0xC0 == 0x80 for byte in piece] for piece in vocabulary.pieces
        ]
        self._n_begun = np.array([mask.count(False) for mask in continuation_masks])
        self._begins_inside = np.array([any(mask[:1]) for mask in continuation_masks])

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = self._vocabulary.ranks()
        return tiktoken.Encoding(
            "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def spans(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token starts and ends in the concatenated texts, and the token count per text."""
        ids_per_text = [self._encode(text) for text in texts]
        ids = np.concatenate(ids_per_text)
        n_char_starts = self._n_begun[ids]
        ends = np.cumsum(n_char_starts)
        return (
            ends - n_char_starts - self._begins_inside[ids],
            ends,
            np.array(list(map(len, ids_per_text))),
        )

    def _encode(self, text: str) -> np.ndarray:
        if len(text) < _MAX_SAFE_CHARACTERS:
            return self._encoding.encode_to_numpy(text, disallowed_special=())
        # Each long whitespace run is exactly one split-pattern match, so encode it as one piece.
        encoders = cycle(
            [self._encoding.encode_ordinary, self._encoding._encode_single_piece]
        )
        parts = (
            encode(part)
            for encode, part in zip(encoders, _LONG_WHITESPACE_PATTERN.split(text))
        )
        return np.fromiter(chain.from_iterable(parts), np.uint32)
