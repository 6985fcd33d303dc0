"""Tests for near-duplicate clustering, validated against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random

import pytest

from taktline.functions.frames import create_local_dataframe
from taktline.llm import queries
from taktline.llm.components import connected_components
from taktline.llm.near_duplicates import (
    LSHForestConfig,
    SimilarityConfig,
    cluster_near_duplicates,
)
from tests.factory import values
from tests.llm.texts import EDGE_CASE_TEXTS, generate_words, words_of


def reference_duplicate_clusters(texts: list[str | None], width: int) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = words_of((text or "").encode().lower().decode())
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        shingle_sets.append(
            {" ".join(words[start : start + width]) for start in starts}
        )
    labels = list(range(len(texts)))
    for (a, left), (b, right) in itertools.combinations(enumerate(shingle_sets), 2):
        sizes = len(left), len(right)
        if (
            left
            and 5 * min(sizes) >= 4 * max(sizes)
            and 9 * len(left & right) >= 4 * sum(sizes)
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingle_sets[n]), label, n == label) for n, label in enumerate(labels)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    positions = rng.sample(range(len(words)), n_edits)
    return [
        generate_words(rng, 1)[0] if pos in positions else word
        for pos, word in enumerate(words)
    ]


def test_sample_corpus_clusters_match_brute_force(spark, medium_source, sample_texts):
    clusters = queries.near_dedup(spark, medium_source)
    assert values(clusters, *clusters.columns) == reference_duplicate_clusters(
        sample_texts, 2
    )


@pytest.mark.parametrize("width", [2, 5])
def test_dense_clusters_near_similarity_threshold_match_brute_force(
    docs_of, no_broadcast, width
):
    rng = random.Random(width)
    base = generate_words(rng, 50 * width)
    passage = generate_words(rng, 80)
    chain = [generate_words(rng, 30 * width)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 2))
    word_lists = [
        replace_random_words(rng, base, rng.choice([5, 6, 6, 7])) for _ in range(250)
    ]
    word_lists += [
        *chain,
        *(passage + generate_words(rng, 25) for _ in range(60)),
        *[passage] * 30,
    ]
    word_lists += [base[: width + n - 1] for n in (8, 10, 13)]
    texts = [*map(" ".join, word_lists), "ONE", "É", "é", *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    # With so few neighbours, many edges are only found by the search of unresolved regions.
    forest_config = LSHForestConfig(
        trees=16, min_depth=2, neighbours=1, cell_rows=4, broadcast_ids=0
    )
    clusters = cluster_near_duplicates(
        docs_of(texts), SimilarityConfig(width), forest_config
    )
    assert values(clusters, *clusters.columns) == reference_duplicate_clusters(
        texts, width
    )


def test_handles_duplicate_and_null_ids(docs_of):
    docs = docs_of(["a b", "a b", "c d", "c d", "a b", "a b"], [1, 2, 2, 3, 1, None])
    clusters = values(cluster_near_duplicates(docs), "doc_id", "component_id", "kept")
    assert clusters == [
        (None, None, True),
        *[(1, 1, True)] * 2,
        *[(2, 1, False)] * 2,
        (3, 1, False),
    ]


def test_connected_components_resolves_long_chains_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    nodes = random.Random(0).sample(range(-3000, 3000), 4000)
    chains = [nodes[:2500], sorted(nodes[2500:])]
    edges = [pair for chain in chains for pair in itertools.pairwise(chain)] + [
        (9999, 9999)
    ]
    result = connected_components(
        create_local_dataframe(spark, edges * 2, "a long, b long").repartition(4)
    )
    expected = sorted(
        (node, min(chain)) for chain in chains for node in sorted(chain)[1:]
    )
    assert values(result, "node", "root") == expected
