"""Tests for language identification: held-out accuracy, mixed texts, scripts and Viterbi decoding."""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from taktline.functions.frames import create_local_dataframe
from taktline.llm import language, queries
from tests.llm.texts import collect_sorted_by_id

SENTENCES = {
    "en": "the children are playing with their dog in the garden while it is raining",
    "de": "die kinder spielen mit ihrem hund im garten während es draußen regnet",
    "ru": "дети играют со своей собакой в саду пока идёт дождь",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [*SENTENCES.items(), (None, "ignored"), ("xx", None), ("yy", "123")]
    return language.fit_languages(
        create_local_dataframe(spark, rows, "lang string, text string")
    )


def test_held_out_accuracy(spark, medium_source):
    documents = pq.read_table(f"{medium_source}/documents.parquet").sort_by("doc_id")
    labels = documents["lang"].to_pylist()
    rows = collect_sorted_by_id(queries.language_id(spark, medium_source))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert (
        np.mean([r["lang_pred"] == labels[r["doc_id"]] for r in rows if r["held_out"]])
        > 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_held_out_labels_are_excluded_from_training(spark, corpus_of):
    rows = [
        (n, "same words", "seen" if zlib.crc32(b"%d" % n) % 5 else "hidden")
        for n in range(40)
    ]
    predictions = collect_sorted_by_id(
        queries.language_id(spark, corpus_of(documents=rows))
    )
    assert {row["lang_pred"] for row in predictions} == {"seen"}


def test_splits_mixed_language_text_into_spans(docs_of, model):
    text = f"😀 {SENTENCES['en'].upper()}. {SENTENCES['de']}: {SENTENCES['ru']}! {SENTENCES['en']}"
    with_foreign_word = SENTENCES["en"].replace("dog", "hund")
    mixed, english = collect_sorted_by_id(
        language.identify_languages(docs_of([text, with_foreign_word]), model)
    )
    spans = [
        (s["lang"], text[s["start"] : s["end"]].lower()) for s in mixed["lang_spans"]
    ]
    assert spans == [*SENTENCES.items(), ("en", SENTENCES["en"])]
    assert mixed["lang_pred"] == "en" and 0.4 < mixed["lang_score"] < 0.6
    assert [span["lang"] for span in english["lang_spans"]] == ["en"]


def test_script_limits_candidates_and_text_without_letters_is_undetermined(
    docs_of, model
):
    docs = docs_of(["щщщ", "治具", None, "", "12 !? 😀"])
    rows = collect_sorted_by_id(language.identify_languages(docs, model))
    assert model.languages == ("de", "en", "ru")
    assert [(row["lang_pred"], row["lang_score"]) for row in rows] == [
        ("ru", 1.0),
        ("de", 0.0),
        *[("und", 0.0)] * 3,
    ]
    assert collect_sorted_by_id(language.remove_unidentified(docs, model)) == [
        {"doc_id": 0, "text": "щщщ"}
    ]


def test_unlabelled_corpus_drops_only_texts_without_letters(docs_of):
    docs = docs_of(["é", "12", None]).selectExpr("*", "string(NULL) AS lang")
    filtered_df = language.remove_unidentified(docs, language.fit_languages(docs))
    assert [row["text"] for row in collect_sorted_by_id(filtered_df)] == ["é"]


def test_viterbi_finds_optimal_path():
    rng, penalty = np.random.default_rng(0), 2.0
    offsets = np.concatenate([[0], np.cumsum(rng.integers(0, 6, 300))])
    scores = rng.normal(size=(offsets[-1], 3)) * 1.5
    path = language.viterbi(scores, offsets, penalty)
    for start, end in itertools.pairwise(offsets):

        def score_path(states) -> float:
            emission_score = sum(
                scores[pos, state] for pos, state in enumerate(states, start)
            )
            return emission_score - penalty * np.count_nonzero(np.diff(states))

        best_score = max(
            map(score_path, itertools.product(range(3), repeat=end - start))
        )
        assert score_path(path[start:end]) == pytest.approx(best_score)
