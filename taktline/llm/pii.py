"""Detect and redact personally identifiable information (PII) using only Spark SQL expressions.

Regular expressions find candidate spans, validators such as the Luhn and mod-97 checksums verify
them, and nearby context words adjust their confidence score. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.llm.expressions import let, prefix_scan

_CONTEXT_BEFORE, _CONTEXT_AFTER = 40, 20
_CUE_BONUS, _DOUBT_PENALTY = 0.3, 0.2
# Context words that suggest a matched number or address is not PII.
_NEGATIVE_CONTEXT_WORDS = (
    "example",
    "sample",
    "dummy",
    "test",
    "version",
    "serial",
    "invoice",
    "order",
    "isbn",
)


@dataclass(frozen=True)
class Detector:
    """Detection rule for one type of PII.

    The leftmost non-overlapping matches of ``pattern`` that pass ``confirm`` get the base
    ``score``, which is boosted if one of the ``cues`` appears nearby. A match that fails validation
    is not retried in a shorter form. Every match must contain a character from the regex character
    class ``markers``, which is used as a prefilter to skip texts that cannot match.
    """

    kind: str
    pattern: str
    score: float
    cues: tuple[str, ...]
    confirm: Callable[[Column], Column] = F.isnotnull
    markers: str = "0-9"


def passes_luhn(number: Column) -> Column:
    """Check whether a string has 14 to 19 digits and a valid Luhn check digit."""

    def weight_digit(digit: Column, position: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (position % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(F.split(F.reverse(_extract_digits(number)), ""), weight_digit)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.length(_extract_digits(number)).between(14, 19) & (checksum % 10 == 0)


def passes_mod_97(iban: Column) -> Column:
    """Check whether an IBAN has valid check digits (ISO 7064)."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    compact = F.replace(iban, F.lit(" "))
    rotated = F.concat(F.substr(compact, F.lit(5)), F.substring(compact, 1, 4))
    remainder = F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)
    return F.length(compact).between(15, 34) & (remainder == 1)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000")


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long runs
# of letters or digits. These four detectors meet the default threshold regardless of context.
CORE_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "mail", "contact"),
        markers="@",
    ),
    Detector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.75,
        ("ip", "host", "client", "login"),
        _is_ip_address,
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.8,
        ("card", "credit", "debit", "visa", "mastercard", "amex"),
        passes_luhn,
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.75,
        ("phone", "tel", "call", "mobile", "fax"),
        _is_phone_number,
    ),
)
# The last two patterns are prone to false positives, so they require a nearby context word.
DETECTORS = (
    *CORE_DETECTORS,
    Detector(
        "iban",
        r"[A-Z](?<![A-Za-z0-9]{2})[A-Z][0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        0.9,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
        passes_mod_97,
    ),
    Detector(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.4,
        ("ssn", "social security", "taxpayer"),
        _is_valid_ssn,
    ),
    Detector(
        "local_phone",
        r"(?<![0-9(+-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ -])[0-9]{3}-[0-9]{4}(?![0-9-])",
        0.35,
        ("phone", "tel", "call", "mobile", "fax"),
    ),
)


def find_personal_data(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, threshold: float = 0.5
) -> DataFrame:
    """Add ``pii_spans``, the validated spans with a score of at least ``threshold``.

    Each span has ``start`` and ``end`` (zero-based code point offsets, end exclusive), ``kind``,
    ``score`` and a ``detector`` index. Spans are sorted by start, then by detector, and spans of
    different kinds may overlap. Null or empty text has no spans; duplicate rows get identical
    results.
    """
    return docs.withColumn("pii_spans", _detect_all_spans(detectors, threshold))


def redact_personal_data(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, threshold: float = 0.5
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder, named after the first span. Null text, text
    without spans and all other columns are left unchanged.
    """

    def redact_text(spans: Column) -> Column:
        # UTF-32 is fixed-width, so it can be sliced without rescanning the text from the start.
        redacted = let(
            F.encode("text", "UTF-32"),
            lambda utf32_text: _redact_spans(utf32_text, spans),
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(F.col("text"))

    return docs.withColumn(
        "text", let(_detect_all_spans(detectors, threshold), redact_text)
    )


def _detect_all_spans(detectors: Sequence[Detector], threshold: float) -> Column:
    spans = F.concat(
        *(_detect_spans(detector, i) for i, detector in enumerate(detectors))
    )
    accepted_spans = F.sort_array(
        F.filter(spans, lambda span: span["score"] >= threshold)
    )
    marker_pattern = (
        f"[{''.join(sorted({detector.markers for detector in detectors}))}]"
    )
    return F.when(F.col("text").rlike(marker_pattern), accepted_spans).otherwise(
        F.array()
    )


def _detect_spans(detector: Detector, number: int) -> Column:
    """Return one detector's spans, with a null for each match that fails validation.

    Offsets are derived from the lengths of the matches and of the gaps between them.
    """
    text = F.col("text")

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            span = F.struct(
                (end - F.length(matches[i])).alias("start"),
                F.lit(number).alias("detector"),
                end.alias("end"),
                F.lit(detector.kind).alias("kind"),
                _score_with_context(detector, gaps[i], gaps[i + 1]).alias("score"),
            )
            return F.when(detector.confirm(matches[i]), span)

        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        end_offsets = F.slice(
            prefix_scan(lengths, lambda acc, length: acc + length), 2, F.size(matches)
        )
        return F.transform(end_offsets, build_span)

    def build_spans_if_matched(matches: Column) -> Column:
        gaps = F.split(text, detector.pattern)
        return F.when(
            F.size(matches) > 0,
            let(gaps, lambda bound_gaps: build_spans(matches, bound_gaps)),
        )

    candidates = F.regexp_extract_all(text, F.lit(detector.pattern), 0)
    return F.coalesce(let(candidates, build_spans_if_matched), F.array())


def _score_with_context(detector: Detector, before: Column, after: Column) -> Column:
    context = F.concat_ws(
        " ",
        F.right(before, F.lit(_CONTEXT_BEFORE)),
        F.left(after, F.lit(_CONTEXT_AFTER)),
    )

    def contains_any(words: Sequence[str]) -> Column:
        pattern = rf"(?i)\b(?:{'|'.join(map(re.escape, words))})\b"
        return context.rlike(pattern).cast("int") if words else F.lit(0)

    adjustment = _CUE_BONUS * contains_any(
        detector.cues
    ) - _DOUBT_PENALTY * contains_any(_NEGATIVE_CONTEXT_WORDS)
    return F.round(F.least(detector.score + adjustment, F.lit(1.0)), 2)


def _redact_spans(utf32_text: Column, spans: Column) -> Column:
    def slice_text(start: Column, end: Column) -> Column:
        segment = F.substring(utf32_text, start * 4 + 1, (end - start) * 4)
        # Decoding strips a leading byte order mark, so prepend one to preserve any in the text.
        return F.decode(
            F.concat(F.lit("\N{BYTE ORDER MARK}".encode("utf-32-be")), segment),
            "UTF-32",
        )

    def build_redacted_text(max_ends: Column) -> Column:
        def redact_segment(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            prefix = slice_text(max_ends[i], span["start"])
            return F.when(span["start"] >= max_ends[i], F.concat(prefix, placeholder))

        suffix = slice_text(F.element_at(max_ends, -1), F.length("text"))
        return F.concat_ws("", F.transform(spans, redact_segment), suffix)

    return let(
        prefix_scan(spans["end"], lambda acc, end: F.greatest(acc, end)),
        build_redacted_text,
    )
