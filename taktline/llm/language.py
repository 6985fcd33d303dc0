"""Language identification with span-level labels for mixed-language text.

Each word is scored per language by naive Bayes over its character trigrams and the whole word.
Only languages written in the word's script are candidates. Viterbi decoding then finds the best
sequence of languages, with a penalty for each switch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.llm.arrays import mix64, counts_to_offsets, group_ids, run_starts
from taktline.llm.batches import (
    with_arrow_columns,
    filter_by_text,
    lists,
    map_text_batches,
    to_struct_array,
    split_text_batches,
)
from taktline.llm.words import window_hashes

UNDETERMINED = "und"

# Unicode scripts, with ids starting at 2. Id 0 is a non-letter, and 1 a letter of any other script.
SCRIPTS = """Latin Greek Cyrillic Armenian Hebrew Arabic Devanagari Bengali Gurmukhi Gujarati Tamil
    Telugu Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer
    Hiragana Katakana Han""".split()
_N_SCRIPTS = len(SCRIPTS) + 2
# A language uses a script if at least this fraction of its words is written in it.
_MIN_SCRIPT_SHARE = 0.02
_MAX_FEATURES = 1 << 18
_SMOOTHING = 0.05
# Maximum per-word penalty for a language that uses the word's script, and for one that does not.
_WORD_EVIDENCE, _WRONG_SCRIPT = 8.0, 1000.0
_SCHEMA = """lang_pred string, lang_score double,
    lang_spans array<struct<start: long, end: long, lang: string>>"""


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of the hashed features, and the scripts used, for each language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    scripts: np.ndarray


def fit_languages(labelled_df: DataFrame, max_weights: int = 1 << 23) -> LanguageModel:
    """Fit a naive Bayes model on all rows with a non-null ``text`` and ``lang``.

    The model has at most ``max_weights`` weights, so a very large number of languages causes more
    hash collisions. Counts are integers, so the model does not depend on the partitioning.
    """
    train_df = (
        labelled_df.select("text", "lang")
        .dropna()
        .filter(F.col("lang") != UNDETERMINED)
    )
    languages_df = (
        labelled_df.select("lang").filter(F.col("lang") != UNDETERMINED).distinct()
    )
    languages = sorted(row.lang for row in languages_df.collect())
    n_features = max(1, min(_MAX_FEATURES, max_weights // max(len(languages), 1)))
    n_columns = n_features + _N_SCRIPTS
    script_table = _script_table()

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), n_columns), np.int64)
        for batch in split_text_batches(batches):
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                words = _WordBatch(texts, script_table)
                lang_totals = totals[languages.index(language.as_py())]
                word_counts = np.bincount(words.numbers)
                features, word_ids = words.features(n_features)
                np.add.at(lang_totals, features, word_counts[word_ids])
                np.add.at(lang_totals[n_features:], words.scripts, word_counts)
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_indices, "n": totals.ravel()[nonzero_indices]}
        )

    sparse_counts = (
        map_text_batches(train_df, count_features, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(languages), n_columns))
    counts.flat[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    is_observed = counts.any(axis=1)
    feature_freqs, script_freqs = (
        block / block.sum(axis=1, keepdims=True)
        for block in np.hsplit(counts[is_observed], [n_features])
    )
    return LanguageModel(
        tuple(
            language for language, has_words in zip(languages, is_observed) if has_words
        ),
        np.log(feature_freqs + _SMOOTHING / n_features).astype(np.float32),
        script_freqs >= _MIN_SCRIPT_SHARE,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 20.0,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_spans`` (zero-based code points, end exclusive).

    The prediction is the language whose spans contain the most letters, with ties broken
    alphabetically. The score is that language's mean probability over all words, weighted by word
    length. It is low for mixed or ambiguous text, and 0 for a script that no language in the model
    uses. Text that is null or has no letters gets ``und`` with score 0, as does any text when the
    model is empty.
    """
    script_table = _script_table()
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> tuple:
        words = _WordBatch(texts, script_table)
        n_languages = len(model.languages)
        if not (n_languages and len(words.numbers)):
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)
        scores = _word_scores(words, model)
        path = viterbi(scores[words.numbers], words.offsets, switch_penalty)

        doc_idx = group_ids(np.diff(words.offsets))
        word_lengths = words.ends - words.starts
        letter_counts = np.bincount(
            doc_idx * n_languages + path, word_lengths, len(texts) * n_languages
        )
        letter_counts = letter_counts.reshape(len(texts), n_languages)
        predictions = np.where(
            letter_counts.any(axis=1), letter_counts.argmax(axis=1), n_languages
        )
        probs = np.exp(scores)
        probs /= np.maximum(probs.sum(axis=1, keepdims=True), 1)
        weighted_prob_sums = np.bincount(
            doc_idx,
            probs[words.numbers, predictions[doc_idx]] * word_lengths,
            len(texts),
        )

        first_words = run_starts(doc_idx, path)
        last_words = np.append(first_words[1:], len(path)) - 1
        spans = to_struct_array(
            start=words.starts[first_words],
            end=words.ends[last_words],
            lang=labels.take(path[first_words]),
        )
        return (
            labels.take(predictions),
            np.round(weighted_prob_sums / np.maximum(letter_counts.sum(axis=1), 1), 6),
            lists(np.searchsorted(first_words, words.offsets), spans),
        )

    return with_arrow_columns(docs, predict_batch, _SCHEMA, keep)


def remove_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep documents whose identified language scores at least ``min_score``, with all columns.

    The default threshold keeps text that is split evenly between two known languages. An empty
    model cannot classify, so in that case only texts without letters are removed.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("lang_score") >= min_score
    )
    return filter_by_text(
        docs, lambda df: identify_languages(df, model).filter(is_identified)
    )


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Decode the best language for each row of ``scores``, with documents delimited by ``offsets``.

    A document skips decoding if no segment favors another language over its overall best by half
    the penalty, since then no switch can improve its score. The remaining documents are decoded
    together, one word per step.
    """
    counts = np.diff(offsets)
    starts = offsets[:-1][counts > 0]
    counts = counts[counts > 0]
    doc_idx = group_ids(counts)
    path = np.add.reduceat(scores, starts, dtype=float).argmax(axis=1)[doc_idx]
    baseline_scores = scores[np.arange(len(path)), path]
    needs_decoding = np.zeros(len(starts), bool)
    for lang_scores in scores.T:
        margin = (lang_scores - baseline_scores).astype(float)
        # Offset each document below all earlier prefix sums, so one running minimum covers them all.
        prefix_sums = np.cumsum(margin) - doc_idx * np.abs(margin).sum()
        needs_decoding[
            doc_idx[
                prefix_sums - np.minimum.accumulate(prefix_sums - margin)
                >= switch_penalty / 2
            ]
        ] = True

    longest_first = np.flatnonzero(needs_decoding)[np.argsort(-counts[needs_decoding])]
    starts = starts[longest_first]
    counts = counts[longest_first]
    n_active = np.searchsorted(-counts, -np.arange(counts.max(initial=0))).tolist()
    path_scores = np.zeros((len(starts), scores.shape[1]))
    backpointers = np.zeros(scores.shape, np.int32)
    languages = np.arange(scores.shape[1])
    for step, n in enumerate(n_active):
        positions = starts[:n] + step
        prev_scores = path_scores[:n]
        switch_scores = prev_scores.max(axis=1, keepdims=True) - switch_penalty
        backpointers[positions] = np.where(
            prev_scores >= switch_scores, languages, prev_scores.argmax(axis=1)[:, None]
        )
        path_scores[:n] = np.maximum(prev_scores, switch_scores) + scores[positions]
    state = path_scores.argmax(axis=1)
    for step, n in reversed(list(enumerate(n_active))):
        positions = starts[:n] + step
        path[positions] = state[:n]
        state[:n] = backpointers[positions, state[:n]]
    return path


class _WordBatch:
    """Lowercased, dictionary-encoded words of a batch. A word is a run of letters in one script."""

    def __init__(self, texts: pa.Array, script_table: np.ndarray):
        lowercased = pc.utf8_lower(texts.fill_null("")).to_pylist()
        code_points = np.frombuffer(
            " ".join([*lowercased, ""]).encode("utf-32-le"), "<u4"
        )
        script_ids = script_table[code_points]
        boundaries = run_starts(script_ids)
        word_runs = np.flatnonzero(script_ids[boundaries])
        starts = boundaries[word_runs]
        ends = boundaries[word_runs + 1]
        text_starts = counts_to_offsets([len(text) + 1 for text in lowercased])
        self.offsets = np.searchsorted(starts, text_starts)
        base_offsets = np.repeat(text_starts[:-1], np.diff(self.offsets))
        self.starts = starts - base_offsets
        self.ends = ends - base_offsets

        buffers = [
            None,
            pa.py_buffer(np.append(boundaries, len(code_points)) * 4),
            pa.py_buffer(code_points),
        ]
        words = pa.Array.from_buffers(pa.large_binary(), len(boundaries), buffers).take(
            word_runs
        )
        encoded = words.dictionary_encode()
        self.numbers = encoded.indices.to_numpy()
        self._spellings = encoded.dictionary
        self.scripts = np.zeros(len(self._spellings), np.intp)
        self.scripts[self.numbers] = script_ids[starts]

    def features(self, n_features: int) -> tuple[np.ndarray, np.ndarray]:
        """Return hashed trigram and whole-word features of distinct words, and their word ids."""
        padded = bytes(4).join([b"", *self._spellings.to_pylist(), b""])
        code_points = np.frombuffer(padded, "<u4").astype(np.uint64)
        trigram_hashes = mix64(window_hashes(code_points, 3)[code_points[1:-1] != 0])
        lengths = pc.binary_length(self._spellings).to_numpy() // 4
        word_hashes = mix64(
            np.add.reduceat(trigram_hashes, counts_to_offsets(lengths)[:-1])
        )
        features = (
            np.concatenate([trigram_hashes, word_hashes]) >> 32
        ) * n_features >> 32
        return features.astype(np.intp), np.concatenate(
            [group_ids(lengths), np.arange(len(lengths))]
        )


def _word_scores(words: _WordBatch, model: LanguageModel) -> np.ndarray:
    """Return the log likelihood per distinct word and language, relative to the best candidate."""
    features, word_ids = words.features(model.log_probabilities.shape[1])
    scores = np.column_stack(
        [
            np.bincount(word_ids, log_probs[features])
            for log_probs in model.log_probabilities
        ]
    )
    is_candidate = model.scripts.T[words.scripts]
    scores -= scores.max(axis=1, keepdims=True, where=is_candidate, initial=-np.inf)
    return np.where(
        is_candidate, np.maximum(scores, -_WORD_EVIDENCE), -_WRONG_SCRIPT
    ).astype("f4")


@cache
def _script_table() -> np.ndarray:
    """Build a lookup table from Unicode code point to script id."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.zeros(len(all_chars), np.uint8)
    script_pattern = regex.compile(
        "|".join([*(rf"(\p{{{name}}}+)" for name in SCRIPTS), "."])
    )
    for letter_run in regex.finditer(r"\p{L}+", all_chars):
        for script_run in script_pattern.finditer(all_chars, *letter_run.span()):
            table[script_run.start() : script_run.end()] = 1 + (
                script_run.lastindex or 0
            )
    return table
