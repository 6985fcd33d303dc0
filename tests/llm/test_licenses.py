"""Tests for detecting license notices in synthetic texts."""

from __future__ import annotations

import random
import re

import pytest

from taktline.llm import licenses, queries
from taktline.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.llm.texts import EDGE_CASE_TEXTS, collect_sorted_by_id, get_executed_plan

LICENSE_PHRASES = {
    "mit": ["under", "the", "mit", "license"],
    "apache-2": ["apache", "license", "version", "2"],
    "cc-by-nc": ["cc", "by", "nc"],
}


def reference_license_scan(text: str | None) -> dict:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for label, phrase in LICENSE_PHRASES.items()
        for start, word in enumerate(words)
        if word == phrase[0] and words[start : start + len(phrase)] == phrase
    ]
    return {
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": min(matches)[0] if matches else None,
        "last_word": max(matches)[0] if matches else None,
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def test_indexed_scan_matches_brute_force(spark, corpus_of, sample_texts):
    rng = random.Random(0)
    parts = [
        "Under the",
        "MIT",
        "license",
        "lİcense",
        "Apache_License",
        "version 2",
        "cc-BY",
        "nc",
    ]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1500)]
    texts += [
        "cc by nc " * 20_000,
        "cc by\N{NO-BREAK SPACE}nc",
        *EDGE_CASE_TEXTS,
        *sample_texts[:300],
    ]
    result = queries.license_scan(spark, corpus_of(documents=enumerate(texts)))
    assert not re.search("Python|Arrow", get_executed_plan(result))
    for text, row in zip(texts, collect_sorted_by_id(result), strict=True):
        assert reference_license_scan(text).items() <= row.items(), text
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(row["labels"])


def test_reworded_notices_require_key_phrases(docs_of):
    prefix = "Redistribution and use in source and binary forms,"
    expected = {
        f"{prefix} with or without any change, are permitted provided that the conditions": [
            "bsd"
        ],
        f"{prefix} with or without modification, are forbidden provided that the conditions": [],
        "see the GNU Lesser General Public License": ["lgpl"],
        "GNU General Public License": ["gpl"],
        "the general public needs no license from a gnu": [],
    }
    template_texts = [template.wording for template in TEMPLATES]
    rows = collect_sorted_by_id(
        licenses.scan_licenses(docs_of([*template_texts, *expected]))
    )
    scans = [row["license_scan"] for row in rows]
    for index, scan in enumerate(scans[: len(template_texts)]):
        assert (index, 0, 1) in [
            (n["template"], n["start"], n["score"]) for n in scan["notices"]
        ]
    reworded = [scan["notices"] for scan in scans[len(template_texts) :]]
    assert [[n["label"] for n in notices] for notices in reworded] == list(
        expected.values()
    )
    assert 0.6 < reworded[0][0]["score"] < 1


def test_idf_is_computed_from_corpus(docs_of):
    docs = docs_of(["free free", "free", "gift", None])
    templates = [LicenseTemplate("x", "[free gift] ok")]
    idf = licenses.inverse_document_frequencies(docs, templates)
    assert sorted(idf, key=idf.get) == ["free", "gift", "ok"]
    with pytest.raises(ValueError, match="key phrases"):
        licenses.scan_licenses(docs, [LicenseTemplate("x", "[free] gift")])
