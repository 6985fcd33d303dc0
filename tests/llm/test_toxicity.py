"""Tests for the toxicity classifier. The offensive sentences are synthetic test data."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from taktline.functions.frames import create_local_dataframe
from taktline.llm import queries, toxicity
from tests.llm.texts import collect_sorted_by_id, generate_words


def test_held_out_accuracy(spark, medium_source):
    source = medium_source.replace("sf0.01", "sf0.1")
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_sorted_by_id(queries.toxicity_scores(spark, source))
    }
    assert all(
        row["predicted"] == (0.5 <= row["score"] <= 1) for row in rows_by_id.values()
    )
    labels = pq.read_table(f"{source}/labels.parquet").to_pylist()
    held_out = [label for label in labels if rows_by_id[label["doc_id"]]["held_out"]]
    for toxic, min_recall in ((1, 0.85), (0, 0.98)):
        predicted = [
            rows_by_id[r["doc_id"]]["predicted"]
            for r in held_out
            if r["toxic"] == toxic
        ]
        assert np.mean(np.equal(predicted, toxic)) >= min_recall


def test_held_out_labels_do_not_leak_into_scores(spark, corpus_of):
    docs = [(n, "you nitwit" if n % 3 == 0 else "good day") for n in range(90)] + [
        (90, None)
    ]

    def compute_scores(flip_held_out: bool) -> list[float]:
        is_flipped = [
            flip_held_out and zlib.crc32(b"%d" % n) % 5 == 0 for n in range(90)
        ]
        labels = [(n, int((n % 3 == 0) != is_flipped[n])) for n in range(90)] + [
            (90, None)
        ]
        rows = collect_sorted_by_id(
            queries.toxicity_scores(spark, corpus_of(documents=docs, labels=labels))
        )
        return [row["score"] for row in rows]

    baseline_scores = compute_scores(flip_held_out=False)
    assert baseline_scores[0] > 0.9 and baseline_scores[1] == baseline_scores[90] < 0.1
    assert compute_scores(flip_held_out=True) == pytest.approx(baseline_scores)


def test_counterfactual_penalty_reduces_identity_term_bias(spark, docs_of):
    # One identity term appears only in toxic examples, so the baseline model learns to flag the term itself.
    rng = random.Random(0)
    examples = [("gay people are nitwits", 1)] * 60 + [("what nitwits", 1)] * 4
    examples += [("what a day", 0)] * 40
    examples += [("people are kind", 0)] * 40 + [("gay people are awful", 1)] * 4
    docs = docs_of(
        [f"{text}. {' '.join(generate_words(rng, 5))}" for text, _ in examples]
    )
    labels = create_local_dataframe(
        spark, enumerate(label for _, label in examples), "doc_id long, toxic int"
    )
    long_text_with_insult = "ok " * 99_999 + "Nitwits!"
    eval_docs = docs_of(
        ["my gay friend", "my lesbian friend", "gay nitwits", long_text_with_insult]
    )

    def compute_scores(weight: float) -> list[float]:
        model = toxicity.fit_toxicity(
            docs, labels, toxicity.TrainingConfig(counterfactual_weight=weight)
        )
        return [
            row["toxicity"]
            for row in collect_sorted_by_id(toxicity.score_toxicity(eval_docs, model))
        ]

    baseline_scores = compute_scores(0)
    debiased_scores = compute_scores(20)
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert debiased_scores[0] < 0.2 and debiased_scores[0] == pytest.approx(
        debiased_scores[1], abs=0.01
    )
    assert min(debiased_scores[2:]) > 0.9


def test_single_class_labels_yield_constant_score(spark, docs_of):
    docs = docs_of(["a", "b", None])
    label_rows = [(0, 0), (0, 0), (1, 0), (None, 1), (2, 7)]
    labels = create_local_dataframe(spark, label_rows, "doc_id long, toxic int")
    scored = collect_sorted_by_id(
        toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    )
    assert [row["toxicity"] for row in scored] == pytest.approx([0.25] * 3)
