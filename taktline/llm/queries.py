"""Queries that run each operator on a corpus directory, replacing large outputs with digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taktline.llm import (
    bpe,
    decontamination,
    language,
    licenses,
    near_duplicates,
    neighbours,
    pii,
    substrings,
    token_counts,
    toxicity,
)
from taktline.llm.expressions import is_held_out
from taktline.llm.license_templates import CORE_PHRASES
from taktline.llm.tables import read_documents, read_table
from taktline.llm.vocabulary import Vocabulary
from taktline.sources.folders import materialize

_QUERY_SAMPLE_INTERVAL = 50


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Count and locate the PII spans in each document."""
    spans = F.col("pii_spans")
    core_spans = F.filter(
        spans, lambda span: span["detector"] < len(pii.CORE_DETECTORS)
    )

    def count_core_spans(kind: str) -> Column:
        return F.size(F.filter(core_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(span_array: Column) -> Column:
        entries = F.transform(
            span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return pii.find_personal_data(read_documents(spark, source)).select(
        "doc_id",
        *(
            count_core_spans(detector.kind).alias(f"n_{detector.kind}")
            for detector in pii.CORE_DETECTORS
        ),
        F.sha2(format_spans(core_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        spans["score"].alias("span_scores"),
    )


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate passages of 20 or more words and hash the remaining text."""
    normalized_text = F.col("text")
    for whitespace in "\t\n\v\f\r":
        normalized_text = F.replace(normalized_text, F.lit(whitespace), F.lit(" "))
    return substrings.remove_repeated_passages(read_documents(spark, source)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Label each document with the licenses whose notices it contains."""
    notices = F.col("license_scan")["notices"]
    core_notices = F.filter(
        notices, lambda notice: notice["template"] < len(CORE_PHRASES)
    )

    def format_labels(notice_array: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notice_array["label"])), ",")

    return licenses.scan_licenses(read_documents(spark, source)).select(
        "doc_id",
        "license_scan.n_words",
        F.size(core_notices).cast("long").alias("n_base"),
        F.array_min(core_notices["start"]).cast("long").alias("first_word"),
        F.array_max(core_notices["start"]).cast("long").alias("last_word"),
        format_labels(core_notices).alias("base_labels"),
        format_labels(notices).alias("labels"),
        F.coalesce(F.array_max(notices["score"]), F.lit(0.0)).alias("score"),
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train a toxicity classifier with a 20% holdout and score all documents."""
    docs = read_documents(spark, source)
    labels = read_table(spark, source, "labels")
    model = toxicity.fit_toxicity(docs, labels.filter(~is_held_out()))
    return toxicity.score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def bpe_round_trip(
    spark: SparkSession, source: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token IDs and decoded bytes."""
    vocabulary = Vocabulary.load(rank_file)
    token_ids = F.col("token_ids")
    return bpe.encode(
        read_documents(spark, source), vocabulary, keep=["doc_id"]
    ).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode(token_ids, vocabulary), 256).alias("decoded_sha256"),
    )


def language_id(spark: SparkSession, source: str) -> DataFrame:
    """Train a language classifier with a 20% holdout and predict each document's language."""
    docs = read_documents(spark, source)
    model = language.fit_languages(docs.filter(~is_held_out()))
    return language.identify_languages(docs, model, keep=["doc_id"]).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.col("lang_spans").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report which benchmark items each document overlaps and where the overlaps occur."""
    docs = read_documents(spark, source)
    benchmark = read_table(spark, source, "benchmark")
    overlaps = F.col("benchmark_overlaps")
    return decontamination.find_benchmark_overlaps(
        docs, benchmark, keep=["doc_id"]
    ).select(
        "doc_id",
        (F.size(overlaps) > 0).alias("contaminated"),
        F.size(overlaps).cast("long").alias("n_items"),
        F.coalesce(F.array_max(overlaps["item_share"]), F.lit(0.0)).alias(
            "max_item_share"
        ),
        overlaps.alias("overlaps"),
    )


def tokens_per_line(
    spark: SparkSession, source: str, rank_file: str | None = None
) -> DataFrame:
    """Count tokens per document and per line."""
    return token_counts.attribute_tokens(
        read_documents(spark, source),
        Vocabulary.load(rank_file),
        token_counts.line_sections(),
        keep=["doc_id"],
    )


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours for each ID divisible by 50."""
    embeddings = read_table(spark, source, "embeddings")
    index = materialize(neighbours.build_index(embeddings))
    queries = embeddings.filter(F.col("vec_id") % _QUERY_SAMPLE_INTERVAL == 0)
    return neighbours.nearest_neighbours(index, queries, k=5)


def near_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents that share at least 80% of their word bigrams and keep one per cluster."""
    config = near_duplicates.SimilarityConfig(shingle_words=2)
    return near_duplicates.cluster_near_duplicates(
        read_documents(spark, source), config
    )


QUERIES = (
    personal_data,
    substring_dedup,
    license_scan,
    toxicity_scores,
    bpe_round_trip,
    language_id,
    benchmark_contamination,
    tokens_per_line,
    embedding_neighbours,
    near_dedup,
)
