"""Tests for substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from taktline.llm import queries, substrings
from tests.factory import values
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    sha256_hex,
    generate_words,
    words_of,
)


def reference_substring_dedup(texts: list[str | None], window: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        removed_indices = set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_indices.update(range(start, start + window))
            seen.add(passage)
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
    return deduplicated


def test_dedup_matches_reference_on_sample_corpus(spark, medium_source, sample_texts):
    rows = collect_sorted_by_id(queries.substring_dedup(spark, medium_source))
    assert [
        (r["n_words"], r["n_words"] - r["n_removed"], r["kept_sha256"]) for r in rows
    ] == [
        (len(words_of(text)), len(kept_words), sha256_hex(" ".join(kept_words)))
        for text, kept_words in zip(
            sample_texts, reference_substring_dedup(sample_texts, 20), strict=True
        )
    ]


@pytest.mark.parametrize("window", [1, 5, 20])
def test_removes_duplicates_across_blocks_and_shards(docs_of, window):
    rng = random.Random(window)
    passage = generate_words(rng, 25)
    texts = [" ".join(generate_words(rng, rng.randrange(60), 3)) for _ in range(60)]
    texts += [
        " ".join([*generate_words(rng, 9), *passage[n % 8 :], *generate_words(rng, 9)])
        for n in range(60)
    ]
    texts += [
        "la " * 20_000,
        "x" * 50_000 + " y",
        "x" * 49_999 + "z y",
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    docs = docs_of(texts, [(i - 50) * 10**16 for i in range(len(texts))])
    rows = collect_sorted_by_id(
        substrings.remove_repeated_passages(docs, window, block_bytes=10_000)
    )
    assert [words_of(row["text"]) for row in rows] == reference_substring_dedup(
        texts, window
    )


def test_handles_line_breaks_and_duplicate_or_null_ids(docs_of):
    docs = docs_of(["a b c", "a b c", "x\n a b y\tz ", "a b c"], [1, 1, 2, None])
    assert values(substrings.remove_repeated_passages(docs, 2), "doc_id", "text") == [
        (None, "a b c"),
        (1, ""),
        (1, "a b c"),
        (2, "x\ny\tz"),
    ]


def test_sketch_has_low_false_positive_rate():
    text = " ".join(generate_words(random.Random(0), 100_000))
    docs = pa.table({"block": pa.array([0], pa.int32()), "doc_id": [1], "text": [text]})
    passes = substrings._DedupPasses(window=20, n_shards=1)
    assert (
        len(passes.fingerprint(docs, substrings.estimate_repeats(passes.sketch(docs))))
        < 500
    )
