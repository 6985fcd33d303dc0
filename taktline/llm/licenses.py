"""Detect license notices in Spark SQL expressions, using a positional index of rare words.

One pass computes the document frequency of each template word. An inverted index then maps the
highest-IDF required words to their templates and positions. Each hit in a document implies a
start offset for a template; where two hits agree, the text at that offset is scored against the
template and its key phrases are verified. Only the word counts are shuffled.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.llm.expressions import nested_literal, let, text_or_empty
from taktline.llm.license_templates import TEMPLATES, LicenseTemplate

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_POSTINGS_TYPE = "map<string, array<struct<template: int, place: int>>>"
_TEMPLATES_TYPE = """array<struct<
    label: string, slack: int, words: array<string>, weights: array<double>, keys: array<string>
>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.6,
) -> DataFrame:
    """Add a ``license_scan`` struct with the text's ``n_words`` and ``notices``, in text order.

    Words are case-insensitive runs of ASCII letters, digits and non-ASCII characters. Each notice
    has a ``template`` index, a ``label``, an implied ``start`` (zero-based word offset) and a
    ``score``: the IDF-weighted fraction of template words found near their expected positions.
    Every occurrence of a complete template is detected. Null or empty text has no words and no
    notices, duplicate rows get identical results, and all other columns are preserved.
    """
    idf = inverse_document_frequencies(docs, templates)
    postings = nested_literal(_build_postings(templates, idf), _POSTINGS_TYPE)
    compiled = nested_literal(
        [_compile_template(template, idf) for template in templates], _TEMPLATES_TYPE
    )

    def scan_words(words: Column) -> Column:
        def build_notice(candidate: Column) -> Column:
            template_idx = F.pmod(candidate, len(templates)).cast("int")
            start = ((candidate - template_idx) / len(templates)).cast("int")
            return F.struct(
                template_idx.alias("template"),
                compiled[template_idx]["label"].alias("label"),
                F.greatest(start, F.lit(0)).alias("start"),
                let(
                    compiled[template_idx],
                    lambda template: _score_match(words, start, template),
                ).alias("score"),
            )

        notices = F.transform(
            _find_candidate_matches(words, postings, len(templates)), build_notice
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.filter(notices, lambda notice: notice["score"] >= min_score).alias(
                "notices"
            ),
        )

    return docs.withColumn("license_scan", let(_tokenize_document(), scan_words))


def inverse_document_frequencies(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> dict[str, float]:
    """Compute the smoothed IDF of every template word across all documents."""
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.wording)}
    )
    matched_words = F.array_intersect(
        _tokenize_document(), nested_literal(vocabulary, "array<string>")
    )
    # Append an empty-string sentinel to each document so the same pass also counts documents.
    occurrences = docs.select(
        F.explode(F.array_append(matched_words, "")).alias("word")
    )
    counts = defaultdict(int, occurrences.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + counts[""]) / (1 + counts[word])) for word in vocabulary
    }


def _tokenize_document() -> Column:
    # Mask the Kelvin sign, the only non-ASCII character that lowercases to a plain ASCII letter.
    masked = F.replace(
        text_or_empty(), F.lit("\N{KELVIN SIGN}"), F.lit("\N{REPLACEMENT CHARACTER}")
    )
    return F.regexp_extract_all(F.lower(masked), F.lit(_WORD_PATTERN), 0)


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.lower())


def _extract_key_phrases(template: LicenseTemplate) -> list[tuple[int, list[str]]]:
    """Return the word offset and the words of each key phrase in the template."""
    phrases = [
        (len(_tokenize(template.wording[: match.start()])), _tokenize(match.group()))
        for match in re.finditer(r"\[.*?\]", template.wording)
    ]
    if min((len(words) for _, words in phrases), default=0) < 2:
        raise ValueError(
            f"a template of {template.label} needs key phrases of two words or more"
        )
    return phrases


def _build_postings(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> dict[str, list[dict]]:
    """Index the two rarest words of each template's rarest key phrase; any match contains both."""
    postings = defaultdict(list)
    for template_idx, template in enumerate(templates):
        rarest_pairs = [
            sorted(enumerate(words, offset), key=lambda entry: -idf[entry[1]])[:2]
            for offset, words in _extract_key_phrases(template)
        ]
        for position, word in max(
            rarest_pairs, key=lambda pair: sum(idf[word] for _, word in pair)
        ):
            postings[word].append({"template": template_idx, "place": position})
    return postings


def _compile_template(template: LicenseTemplate, idf: Mapping[str, float]) -> dict:
    words = _tokenize(template.wording)
    total_idf = sum(idf[word] for word in words)
    return {
        "label": template.label,
        "slack": template.slack,
        "words": words,
        "weights": [idf[word] / total_idf for word in words],
        "keys": [
            f" {' '.join(phrase)} " for _, phrase in _extract_key_phrases(template)
        ],
    }


def _find_candidate_matches(
    words: Column, postings: Column, n_templates: int
) -> Column:
    """Return candidates with at least two hits, encoded as ``start * n_templates + template``."""

    def encode_hits(word: Column, position: Column) -> Column:
        return F.transform(
            postings[word],
            lambda posting: (position - posting["place"]).cast("long") * n_templates
            + posting["template"],
        )

    def find_duplicates(sorted_hits: Column) -> Column:
        return F.array_distinct(
            F.filter(sorted_hits, lambda hit, i: hit == F.get(sorted_hits, i + 1))
        )

    def find_candidates(indexed_words: Column) -> Column:
        hits = F.transform(
            words,
            lambda word, i: F.when(
                F.array_contains(indexed_words, word), encode_hits(word, i)
            ),
        )
        candidates = let(
            F.sort_array(F.flatten(F.array_compact(hits))), find_duplicates
        )
        return F.when(F.size(indexed_words) > 0, candidates).otherwise(F.array())

    return let(F.array_intersect(words, F.map_keys(postings)), find_candidates)


def _score_match(words: Column, start: Column, template: Column) -> Column:
    """Sum the weights of the matched template words, or return null if a key phrase is missing."""

    def slice_with_slack(offset: Column, length: Column | int) -> Column:
        low = F.greatest(offset - template["slack"], F.lit(0))
        high = F.greatest(offset + length + template["slack"], low)
        return F.slice(words, low + 1, high - low)

    def score_word(word: Column, position: Column) -> Column:
        is_match = F.array_contains(slice_with_slack(start + position, 1), word)
        return template["weights"][position] * is_match.cast("int")

    passage = F.concat_ws(
        " ", F.lit(""), slice_with_slack(start, F.size(template["words"])), F.lit("")
    )
    weights = F.transform(template["words"], score_word)
    score = F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)
    return F.when(
        F.forall(template["keys"], lambda phrase: passage.contains(phrase)),
        F.round(score, 6),
    )
