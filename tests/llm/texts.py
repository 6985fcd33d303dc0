"""Synthetic texts and helpers shared by the text operator tests."""

from __future__ import annotations

import hashlib
import random
import re

import tiktoken
from pyspark.sql import DataFrame

from taktline.llm.vocabulary import SPLIT_PATTERN, Vocabulary

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "one",
    "\N{BYTE ORDER MARK}Ünï\N{NO-BREAK SPACE}cödé 治具 😀😀 e\N{COMBINING ACUTE ACCENT} İ ß \x00 \x1c",
    "  two  blanks \n\n and\ttabs\r\n",
    "1234 !!! ---",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 10**6
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect all rows as Python dicts, sorted by ``doc_id``."""
    return sorted(df.toArrow().to_pylist(), key=lambda row: row["doc_id"])


def build_tiktoken_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    ranks = vocabulary.ranks()
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
