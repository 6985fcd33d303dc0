"""Tests for detecting exact and modified benchmark passages in synthetic documents."""

from __future__ import annotations

import itertools
import random
import re

import pyarrow.parquet as pq
import pytest

from taktline.functions.frames import create_local_dataframe
from taktline.llm import queries
from taktline.llm.decontamination import find_benchmark_overlaps, remove_contaminated
from tests.llm.texts import EDGE_CASE_TEXTS, collect_sorted_by_id, generate_words


@pytest.fixture
def benchmark_of(spark):
    return lambda texts: create_local_dataframe(
        spark, enumerate(texts), "item_id long, text string"
    )


def test_sample_corpus_overlaps_match_brute_force(spark, medium_source, sample_texts):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[offset:] for offset in range(11))))

    items = pq.read_table(f"{medium_source}/benchmark.parquet").to_pylist()
    ngrams_by_item = {item["item_id"]: extract_ngrams(item["text"]) for item in items}
    rows = collect_sorted_by_id(queries.benchmark_contamination(spark, medium_source))
    assert any(row["contaminated"] for row in rows)
    for doc_ngrams, row in zip(map(extract_ngrams, sample_texts), rows, strict=True):
        expected = [
            item_id for item_id, ngrams in ngrams_by_item.items() if ngrams & doc_ngrams
        ]
        assert [overlap["item_id"] for overlap in row["overlaps"]] == expected


def test_detects_passage_with_any_two_of_thirteen_words_replaced(docs_of, benchmark_of):
    rng = random.Random(0)
    item = generate_words(rng, 40)
    texts = [
        " ".join(
            [
                "lead",
                *("x" if n in replaced else item[9 + n] for n in range(13)),
                "tail",
            ]
        )
        for replaced in itertools.combinations(range(13), 2)
    ]
    texts.append(" ".join("x" if n % 4 == 3 else word for n, word in enumerate(item)))
    clean_texts = [
        " ".join(item[:10]),
        " ".join(item[10:20]),
        " ".join(item[::-1]),
        *EDGE_CASE_TEXTS,
    ]
    filtered_df = remove_contaminated(
        docs_of([*texts, *clean_texts]), benchmark_of([" ".join(item)])
    )
    assert [row["text"] for row in collect_sorted_by_id(filtered_df)] == clean_texts


@pytest.mark.parametrize("index_bytes", [1 << 20, 200])
def test_locates_overlaps_regardless_of_index_size(docs_of, benchmark_of, index_bytes):
    words = generate_words(random.Random(0), 20)
    items = [
        "Où est la gare, s'il vous plaît?",
        " ".join(words),
        " ".join(words),
        "la " * 30,
    ]
    texts = [
        "Er fragte: «OÙ EST LA GARE S’IL VOUS PLAÎT»",
        "pad " * 200_000 + " ".join([*words[2:9], "x", *words[10:]]),
        "la " * 5000,
        "too short",
        "la " * 5000,
        None,
    ]
    benchmark = benchmark_of([*items, "too short", None, ""])
    options = {"keep": ["doc_id"], "index_bytes": index_bytes}
    rows = collect_sorted_by_id(
        find_benchmark_overlaps(docs_of(texts), benchmark, **options)
    )
    assert list(rows[0]) == ["doc_id", "benchmark_overlaps"]
    assert [
        [tuple(overlap.values()) for overlap in row["benchmark_overlaps"]]
        for row in rows
    ] == [
        [(0, 2, 8, 8, 1.0)],
        [(1, 200_000, 18, 17, 0.85)],
        [(3, 0, 30, 30, 1.0)],
        [],
        [(3, 0, 30, 30, 1.0)],
        [],
    ]
