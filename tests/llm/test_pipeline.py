"""Tests for the five-stage pipeline and for operators on empty tables and conflicting columns."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

import corpus_pipeline
from taktline.functions.frames import create_local_dataframe
from taktline.llm import (
    language,
    licenses,
    pii,
    queries,
    substrings,
    token_counts,
    toxicity,
)
from taktline.llm.__main__ import main
from taktline.llm.decontamination import find_benchmark_overlaps
from taktline.llm.neighbours import build_index, nearest_neighbours
from taktline.llm.tables import read_documents
from taktline.sources.folders import materialize
from tests.factory import values
from tests.llm.texts import EDGE_CASE_TEXTS, build_tiktoken_encoding, generate_words

CONFLICTING_COLUMNS = """lang_pred LANG_SCORE benchmark_overlaps pii_spans license_scan toxicity toxic sections
    kept block shard words documents others class a x.y""".split()


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def test_each_stage_is_applied_and_preserves_input_columns(
    spark, corpus_of, vocabulary
):
    rng = random.Random(0)
    first, second, third, item = (
        " ".join(generate_words(rng, n)) for n in (200, 50, 50, 20)
    )
    # The email address is synthetic.
    texts = [
        first,
        None,
        "1234",
        f"{first} more",
        f"{second} {item}",
        f"{third} jo@mail.example",
    ]
    rows = [(n, text, "en", None, len(text or "")) for n, text in enumerate(texts)]
    source = corpus_of(documents=[*rows, rows[0], (None, "w")], benchmark=[(1, item)])
    docs = input_df = with_conflicting_columns(read_documents(spark, source))
    ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, source))
        ids_per_stage.append(values(docs, "doc_id"))
    assert ids_per_stage == [
        [None, 0, 0, 3, 4, 5],
        [None, 0, 0, 4, 5],
        *[[None, 0, 0, 5]] * 3,
    ]
    assert all(values(docs, "is_lossless"))
    redacted = docs.filter("doc_id = 5").first()
    assert (
        build_tiktoken_encoding(vocabulary).decode(redacted.token_ids)
        == f"{third} <EMAIL>"
    )
    assert (
        redacted.n_chars == len(third) + 8
        and [redacted[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS
    )


def test_empty_corpus_returns_empty_results(spark, corpus_of):
    source = corpus_of()
    jobs = [corpus_pipeline.run, *queries.QUERIES]
    with ThreadPoolExecutor(3) as pool:
        assert list(pool.map(lambda job: job(spark, source).collect(), jobs)) == [
            []
        ] * len(jobs)


def test_operators_preserve_null_and_duplicate_ids_with_conflicting_columns(
    spark, docs_of, vocabulary
):
    ids = [None, 1, 2, 3, 3, None, 4, 5]
    docs = with_conflicting_columns(docs_of(EDGE_CASE_TEXTS, ids)).withColumn(
        "lang", F.lit("en")
    )
    labels = create_local_dataframe(spark, [(3, 1), (4, 0)], "doc_id long, toxic int")
    results = [
        pii.find_personal_data(docs),
        licenses.scan_licenses(docs),
        substrings.remove_repeated_passages(docs),
        toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)),
        language.identify_languages(docs, language.fit_languages(docs)),
        find_benchmark_overlaps(docs, docs.withColumnRenamed("doc_id", "item_id")),
        token_counts.attribute_tokens(docs, vocabulary, token_counts.line_sections()),
    ]
    for result in results:
        assert len({name.lower() for name in result.columns}) == len(result.columns)
        assert sorted((row.doc_id for row in result.collect()), key=str) == sorted(
            ids, key=str
        )
    vectors = docs.withColumns(
        {"vec_id": F.col("doc_id"), "embedding": F.array(F.lit(1.0))}
    )
    assert (
        nearest_neighbours(materialize(build_index(vectors)), vectors).count() == 5 * 4
    )


def test_cli_saves_full_result(spark, corpus_of, output):
    source = corpus_of(documents=[(1, "CC BY-NC"), (2, None)])
    main(["license_scan", "--source", source, "--save", output])
    assert values(spark.read.parquet(output), "doc_id", "labels") == [
        (1, "cc-by-nc"),
        (2, ""),
    ]
