"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re

from taktline.llm import pii, queries
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    sha256_hex,
    get_executed_plan,
)


def extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def is_card(match: str) -> bool:
    luhn_terms = [
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(match)))
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(float, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_pii_scan(text: str | None) -> dict:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    )
    counts = {
        f"n_{kind}": sum(s[1] == n for s in spans)
        for n, kind in enumerate(REFERENCE_RULES)
    }
    return counts | {"base_sha256": sha256_hex(",".join(span[2] for span in spans))}


def test_core_spans_match_reference_regexes(spark, corpus_of, sample_texts):
    rng = random.Random(0)
    parts = [
        *"a1.@+-_ (😀\n",
        "a@b.c",
        "1.2.3.4",
        "256",
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2000)]
    texts += [
        "a@b.c_d@e.f",
        "0" * 30 + "1.2.3.4",
        "9" * 30 + ".2.3.4",
        "1.2.3.4.5.6.7.8",
    ]
    texts += [
        *("a@b.c " * count for count in (255, 256, 257, 512)),
        *EDGE_CASE_TEXTS,
        *sample_texts,
    ]
    result = queries.personal_data(spark, corpus_of(documents=enumerate(texts)))
    assert not re.search("Python|Arrow", get_executed_plan(result))
    for text, row in zip(texts, collect_sorted_by_id(result), strict=True):
        assert reference_pii_scan(text).items() <= row.items(), text


def test_validates_checksums_and_adjusts_scores_by_context(docs_of):
    expected = {
        "DE89 3704 0044 0532 0130 00": [("iban", 0.9)],
        "IBAN GB82WEST12345698765432": [("iban", 1.0)],
        "GB83WEST12345698765432": [],
        "4111111111111111": [("card", 0.8)],
        "test value 4111111111111111": [("card", 0.6)],
        "my card 4111111111111112": [],
        "SSN: 219-09-9999": [("ssn", 0.7)],
        "SSN: 000-09-9999": [],
        "part 219-09-9999": [],
        "call (555) 010-9999": [("local_phone", 0.65)],
        "call +1 (555) 010-9999": [("phone", 1.0)],
        "(555) 010-9999": [],
    }
    rows = collect_sorted_by_id(pii.find_personal_data(docs_of(list(expected))))
    actual = {
        row["text"]: [(s["kind"], s["score"]) for s in row["pii_spans"]] for row in rows
    }
    assert actual == expected


def test_redaction_merges_overlapping_spans_and_preserves_other_text(docs_of):
    expected = {text: text for text in EDGE_CASE_TEXTS} | {
        "😀 a@b.c\N{BYTE ORDER MARK} é 10.0.0.1": "😀 <EMAIL>\N{BYTE ORDER MARK} é <IP>",
        "x@10.0.0.1.example, +1.20.30.40 555 end": "<EMAIL>, <PHONE> end",
    }
    redacted = collect_sorted_by_id(pii.redact_personal_data(docs_of(list(expected))))
    assert [row["text"] for row in redacted] == list(expected.values())


def test_long_runs_and_many_spans_avoid_stack_overflow_and_quadratic_time(docs_of):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + "@",
        "a@" + "b." * 100_000,
        "é a@b.c " * 30_000,
    ]
    redacted = [
        row["text"]
        for row in collect_sorted_by_id(pii.redact_personal_data(docs_of(texts)))
    ]
    assert redacted == [*texts[:2], "<EMAIL>.", "é <EMAIL> " * 30_000]
