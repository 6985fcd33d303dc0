"""Tests for BPE encoding, decoding and per-section token counts, with tiktoken as the reference."""

from __future__ import annotations

import random
import string

import pytest
from pyspark.sql import functions as F

from taktline.functions.frames import create_local_dataframe
from taktline.llm import bpe, queries, token_counts
from taktline.llm.vocabulary import Vocabulary
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    sha256_hex,
    build_tiktoken_encoding,
)


@pytest.fixture(scope="module")
def tricky_texts() -> list[str | None]:
    rng = random.Random(0)
    fragments = [
        *"aab  \n\t1.'é治😀\x00\x1f\x85\xa0 ",
        "'s",
        "'ll",
        " the",
        "<|endoftext|>",
        "ing",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(800)]
    texts += ["".join(chr(rng.randrange(0x800)) for _ in range(300)) for _ in range(20)]
    return [*texts, "a" * 30_001, " " * 5000 + "x", "=" * 999, *EDGE_CASE_TEXTS]


def test_token_ids_match_tiktoken_and_round_trip(
    spark, corpus_of, vocabulary, sample_texts, tricky_texts
):
    texts = [*tricky_texts, *sample_texts[:100]]
    encoding = build_tiktoken_encoding(vocabulary)
    rows = collect_sorted_by_id(
        queries.bpe_round_trip(spark, corpus_of(documents=enumerate(texts)))
    )
    for text, row in zip(texts, rows, strict=True):
        token_ids = encoding.encode_ordinary(text or "")
        expected = [
            len(token_ids),
            sha256_hex(" ".join(map(str, token_ids))),
            sha256_hex(text or ""),
        ]
        assert list(row.values())[1:] == expected, text


def test_small_batches_match_tiktoken(docs_of, vocabulary, tricky_texts):
    rows = collect_sorted_by_id(
        bpe.encode(docs_of(tricky_texts), vocabulary, batch_bytes=1000)
    )
    encode = build_tiktoken_encoding(vocabulary).encode_ordinary
    assert [row["token_ids"] for row in rows] == [
        encode(text or "") for text in tricky_texts
    ]


def test_long_random_words_match_tiktoken(docs_of, vocabulary):
    rng = random.Random(0)
    alphabets = [
        string.ascii_lowercase,
        "etaoinsq",
        "治具の組立ライン工場",
        "абвгдеост",
    ]
    texts = ["".join(rng.choices(alphabet, k=40_000)) for alphabet in alphabets]
    rows = collect_sorted_by_id(bpe.encode(docs_of(texts), vocabulary))
    encode = build_tiktoken_encoding(vocabulary).encode_ordinary
    assert [row["token_ids"] for row in rows] == list(map(encode, texts))


def test_batch_of_null_and_empty_texts_yields_no_tokens(docs_of, vocabulary):
    rows = collect_sorted_by_id(bpe.encode(docs_of([None, ""]), vocabulary))
    assert [row["token_ids"] for row in rows] == [[], []]


def test_rejects_invalid_merge_ranks(tmp_path):
    with pytest.raises(ValueError, match="no merge"):
        list(Vocabulary((b"a", b"b", b"aba")).merges())
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary.load(tmp_path / "ranks")


def test_line_token_counts_sum_to_document_total(
    spark, corpus_of, vocabulary, tricky_texts
):
    rows = collect_sorted_by_id(
        queries.tokens_per_line(spark, corpus_of(documents=enumerate(tricky_texts)))
    )
    encode = build_tiktoken_encoding(vocabulary).encode_ordinary
    for text, row in zip(tricky_texts, rows, strict=True):
        assert row["n_tokens"] == len(encode(text or ""))
        assert sum(line["n_tokens"] for line in row["sections"]) == row["n_tokens"]
        assert "".join(text[s["start"] : s["end"]] for s in row["sections"]) == (
            text or ""
        )


def test_counts_tokens_in_long_whitespace_run(docs_of, vocabulary):
    docs = docs_of(["a" + " " * 1_500_000 + "b"])
    counts_df = token_counts.attribute_tokens(
        docs, vocabulary, token_counts.line_sections()
    )
    assert counts_df.select("n_tokens").first() == (1_500_001,)


@pytest.mark.parametrize(
    ("rule", "title", "body"),
    [("majority", 1, 1), ("first", 2, 0), ("proportional", 4 / 3, 2 / 3)],
)
def test_token_spanning_sections_follows_attribution_rule(
    spark, vocabulary, rule, title, body
):
    # The tokens are "Hello", " world", "!" and two halves of the emoji.
    fields = [
        ("title", 0, 7),
        ("body", 7, 11),
        ("face", 12, 99),
        ("none", None, 3),
        ("nil", 8, 8),
    ]
    fields = [dict(zip(("name", "start", "end"), field)) for field in fields]
    schema = "doc_id long, text string, fields array<struct<name: string, start: int, end: int>>"
    docs = create_local_dataframe(
        spark, [(1, "Hello world!😀", fields), (2, "Hello", None)], schema
    )
    with_sections, without_sections = collect_sorted_by_id(
        token_counts.attribute_tokens(docs, vocabulary, F.col("fields"), rule)
    )
    assert [
        section["n_tokens"] for section in with_sections["sections"]
    ] == pytest.approx([title, body, 2, 0, 0])
    assert (
        with_sections["n_tokens"],
        with_sections["n_crossing"],
        with_sections["n_unassigned"],
    ) == (5, 1, 1)
    assert (without_sections["n_unassigned"], without_sections["sections"]) == (1, [])
