"""A toxicity classifier trained to be insensitive to mentions of identity groups.

The model is a logistic regression on binary word and stem features. For labelled sentences that
contain an identity term, training substitutes other terms and penalizes any change in the score
(counterfactual logit pairing; Garg et al., 2019).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from taktline.llm.arrays import HashIndex, distinct_per_group, group_ids
from taktline.llm.batches import (
    with_arrow_columns,
    lists,
    map_text_batches,
    split_text_batches,
)
from taktline.llm.words import hash_ranges, tokenize_normalized
from taktline.sources.folders import materialize

# Groups of terms that are interchangeable in a sentence without changing its toxicity.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "transgender",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "latino",
        "mexican",
        "white",
    ),
    ("africans", "americans", "arabs", "asians", "europeans", "immigrants", "mexicans"),
    ("blind", "deaf", "disabled", "elderly", "young"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("female", "male", "nonbinary"),
)
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_STEM_BYTES = (4, 5, 6, 7)
_BATCHES_PER_AGGREGATION = 16
_EXAMPLE_SCHEMA = (
    "indices array<int>, values array<double>, label double, weight double"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for the toxicity classifier.

    ``max_labelled`` caps the number of labelled documents; larger inputs are sampled by ID hash.
    At most ``max_features`` words and stems are selected. Each must raise the odds of the toxic
    label by a factor of at least ``min_odds_ratio`` and have a G statistic of at least
    ``min_evidence`` (p = 0.001). The G-test alone would select even the most common words of a
    heavily duplicated toxic document. ``counterfactual_weight`` scales the penalty on score
    changes; at 1, a sentence's counterfactuals have the same total weight as one labelled document.
    """

    max_labelled: int = 200_000
    max_features: int = 20_000
    min_odds_ratio: float = 4.0
    min_evidence: float = 10.83
    l2_penalty: float = 0.1
    counterfactual_weight: float = 20.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, their weights, and the bias (log odds when no feature is present)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Null IDs and labels are ignored, and conflicting labels resolve to toxic. If either class has
    no examples, the model predicts the smoothed toxic rate for every text.
    """
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("long").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(config.max_labelled)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(materialize(sampled_labels)), "doc_id"
    )
    n_rows, n_toxic = labelled_docs.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    labelled_docs = labelled_docs.select("text", "toxic")
    features = _select_features(labelled_docs, n_rows, n_toxic, config)
    if not len(features):
        return ToxicityModel(
            features, np.zeros(0), np.log((n_toxic + 1) / (n_rows - n_toxic + 1))
        )

    estimator = LogisticRegression(
        weightCol="weight",
        regParam=config.l2_penalty / n_rows,
        fitIntercept=False,
        standardization=False,
        maxIter=60,
    )
    weights = estimator.fit(
        _build_training_examples(labelled_docs, features, config)
    ).coefficients.toArray()
    return ToxicityModel(features, weights[:-1], weights[-1])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add a ``toxicity`` score between 0 and 1 that depends only on the text.

    Features are binary, so an insult has the same weight regardless of text length. Null and
    empty texts get the model's base rate.
    """
    index = HashIndex(model.features)

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        feature_indices, offsets = _lookup_feature_indices(texts, index)
        logits = np.bincount(
            group_ids(np.diff(offsets)), model.weights[feature_indices], len(texts)
        )
        return [0.5 + 0.5 * np.tanh((logits + model.bias) / 2)]

    return with_arrow_columns(docs, score_batch, "toxicity double", keep)


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word and stem hashes, including duplicates, with per-text offsets."""
    words = tokenize_normalized(texts)
    hashes = np.zeros((len(words.starts), 1 + len(_STEM_BYTES)), np.uint64)
    hashes[:, 0] = words.hashes()
    for column, stem_size in enumerate(_STEM_BYTES, 1):
        word_indices = np.flatnonzero(words.lengths > stem_size)
        stem_hashes = hash_ranges(
            words.data,
            words.starts[word_indices],
            np.full(len(word_indices), stem_size),
        )
        hashes[word_indices, column] = ~stem_hashes
    nonzero = np.flatnonzero(hashes)
    return hashes.ravel()[nonzero], np.searchsorted(
        nonzero, words.offsets * hashes.shape[1]
    )


def _lookup_feature_indices(
    texts: pa.Array, index: HashIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature indices found in each text, with per-text offsets."""
    hashes, offsets = _hash_features(texts)
    match_positions, feature_indices = index.find(hashes)
    return distinct_per_group(
        feature_indices, np.searchsorted(match_positions, offsets)
    )


def _select_features(
    labelled_docs: DataFrame, n_rows: int, n_toxic: int, config: TrainingConfig
) -> np.ndarray:
    """Select the features most significantly associated with toxic documents, using the G-test."""
    if not 0 < n_toxic < n_rows:
        return np.zeros(0, np.uint64)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = split_text_batches(batches)
        for first_batch in sub_batches:
            counts = []
            for batch in chain(
                [first_batch], islice(sub_batches, _BATCHES_PER_AGGREGATION - 1)
            ):
                hashes, offsets = distinct_per_group(*_hash_features(batch["text"]))
                is_toxic = np.repeat(batch["toxic"].to_numpy() == 1, np.diff(offsets))
                features, n = np.unique(hashes, return_counts=True)
                toxic_count = np.bincount(
                    np.searchsorted(features, hashes[is_toxic]), minlength=len(n)
                )
                counts.append(
                    pa.table(
                        {"feature": features.view("i8"), "n": n, "toxic": toxic_count}
                    )
                )
            grouped = pa.concat_tables(counts).group_by("feature", use_threads=False)
            yield from grouped.aggregate([("n", "sum"), ("toxic", "sum")]).to_batches()

    def log_likelihood(n: Column, toxic_count: Column) -> Column:
        terms = [
            F.when(k > 0, k * F.log(k / n)).otherwise(0)
            for k in (toxic_count, n - toxic_count)
        ]
        return terms[0] + terms[1]

    n = F.col("n")
    toxic_count = F.col("toxic")
    null_log_likelihood = log_likelihood(F.lit(n_rows), F.lit(n_toxic))
    alt_log_likelihood = log_likelihood(n, toxic_count) + log_likelihood(
        n_rows - n, n_toxic - toxic_count
    )
    top_features = (
        map_text_batches(
            labelled_docs, count_features, "feature long, n_sum long, toxic_sum long"
        )
        .groupBy("feature")
        .agg(F.sum("n_sum").alias("n"), F.sum("toxic_sum").alias("toxic"))
        .filter(
            toxic_count / n_toxic
            >= config.min_odds_ratio * (n - toxic_count) / (n_rows - n_toxic)
        )
        .withColumn("evidence", 2 * (alt_log_likelihood - null_log_likelihood))
        .filter(F.col("evidence") >= config.min_evidence)
        .orderBy(F.desc("evidence"), "feature")
        .limit(config.max_features)
    )
    return np.sort(
        np.array([row.feature for row in top_features.collect()], np.int64).view(
            np.uint64
        )
    )


def _build_training_examples(
    labelled_docs: DataFrame, features: np.ndarray, config: TrainingConfig
) -> DataFrame:
    """Build weighted feature vectors for the documents and their counterfactual pairs.

    Each pair is encoded as the difference of its two vectors and emitted once per label. The two
    losses sum to a log-cosh penalty on half the logit difference, so standard logistic regression
    can apply it. The bias is the last feature and cancels out in the difference.
    """
    index = HashIndex(features)
    bias_index = len(features)
    swapper = _IdentityTermSwapper(config.identity_terms)
    schema = to_arrow_schema(StructType.fromDDL(_EXAMPLE_SCHEMA))

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            # MLlib ignores constant features. A zero vector makes the bias vary at a constant loss.
            weights = Counter({(frozenset(), frozenset(), 0): len(batch)})
            for feature_set, toxic in zip(
                _extract_feature_sets(batch["text"], index), batch["toxic"].to_pylist()
            ):
                weights[feature_set | {bias_index}, frozenset(), toxic] += 1
            originals, counterfactuals, pair_weights = swapper.pairs(batch["text"])
            for original, counterfactual, pair_weight in zip(
                _extract_feature_sets(originals, index),
                _extract_feature_sets(counterfactuals, index),
                pair_weights,
            ):
                for label in (0, 1) if original != counterfactual else ():
                    weights[
                        original - counterfactual, counterfactual - original, label
                    ] += (config.counterfactual_weight * pair_weight / 2)
            examples = []
            for (feature_set, negated_set, label), weight in weights.items():
                indices = sorted(feature_set | negated_set)
                values = [1.0 if i in feature_set else -1.0 for i in indices]
                examples.append(
                    dict(zip(schema.names, (indices, values, label, weight)))
                )
            yield pa.RecordBatch.from_pylist(examples, schema)

    unique_examples = (
        map_text_batches(labelled_docs, vectorize_batches, _EXAMPLE_SCHEMA)
        .groupBy("indices", "values", "label")
        .agg(F.sum("weight").alias("weight"))
    )
    return materialize(
        unique_examples.select(_sparse_vector(bias_index + 1), "label", "weight")
    )


def _sparse_vector(size: int) -> Column:
    """Build MLlib ``features`` from ``indices`` and ``values``. SQL can only do this via JSON."""
    vector = F.struct(
        F.lit(0).alias("type"), F.lit(size).alias("size"), "indices", "values"
    )
    vector_json = F.to_json(F.struct(vector.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))[
        "vector"
    ].alias("features")


def _extract_feature_sets(texts: pa.Array, index: HashIndex) -> list[frozenset[int]]:
    feature_indices, offsets = _lookup_feature_indices(texts, index)
    return list(map(frozenset, lists(offsets, feature_indices).to_pylist()))


class _IdentityTermSwapper:
    """Generates counterfactuals by removing an identity term or swapping it within its group."""

    def __init__(self, term_groups: Sequence[Sequence[str]]):
        self._others = {
            term: [*(other for other in group if other != term), ""]
            for group in term_groups
            for term in group
        }
        self._terms = re.compile(rf"\b(?:{'|'.join(map(re.escape, self._others))})\b")
        hashes = tokenize_normalized(pa.array(list(self._others), pa.string())).hashes()
        self._index = HashIndex(np.unique(hashes))

    def pairs(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, list[float]]:
        """Return original sentences, their counterfactuals, and each pair's fractional weight."""
        words = tokenize_normalized(texts)
        matching_rows = np.unique(
            group_ids(words.counts)[self._index.find(words.hashes())[0]]
        )
        originals = []
        counterfactuals = []
        pair_weights = []
        for text in texts.take(matching_rows).to_pylist():
            for sentence in _SENTENCE_PATTERN.findall(text.lower()):
                for term in set(self._terms.findall(sentence)):
                    fragments = re.split(rf"\b{re.escape(term)}\b", sentence)
                    replacements = self._others[term]
                    originals += [sentence] * len(replacements)
                    counterfactuals += [
                        replacement.join(fragments) for replacement in replacements
                    ]
                    pair_weights += [1 / len(replacements)] * len(replacements)
        return (
            pa.array(originals, pa.string()),
            pa.array(counterfactuals, pa.string()),
            pair_weights,
        )
