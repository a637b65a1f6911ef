"""Detect and redact plain or obfuscated PII: emails, IP addresses, card and phone numbers."""

from __future__ import annotations

import bisect
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.columns import map_texts
from pricelens.llm.deobfuscation import (
    BRACKETED_AT,
    DIGIT_WORD,
    OBFUSCATED_DOT,
    NormalisedText,
    normalise,
)

# Prefilters for texts that may contain plain or obfuscated PII. Arrow evaluates these much faster
# than the detectors and transducers can run. Any non-ASCII character other than accented Latin
# letters and common typographic symbols is treated as possible obfuscation.
PLAIN_PREFILTER = "[0-9@]"
OBFUSCATION_PREFILTER = "|".join(
    [
        r"[^\x00-\x7FÀ-ž‘’‚“”„«»—…•°©®£€¡¿]| AT | @ ",
        f"(?i:{BRACKETED_AT}|{OBFUSCATED_DOT}|plus {DIGIT_WORD})",
        f"(?i:[0-9][ ().-]+{DIGIT_WORD}|{DIGIT_WORD}[ (),.-]+(?:[0-9]|{DIGIT_WORD}))",
    ]
)
OUTER_DIGIT_WORDS = regex.compile(
    rf"(?i)^(?:{DIGIT_WORD} )+|(?: {DIGIT_WORD}){{1,19}}$"
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool


class Detector(NamedTuple):
    """A regex pattern with an allowed digit count range and a validator for its matches."""

    pattern: regex.Pattern
    digits: range = range(1 << 31)
    check: Callable[[str], bool] = bool

    def find(self, text: str) -> list[regex.Match]:
        """Return valid leftmost non-overlapping matches. Rejected matches are not rescanned."""
        matches = self.pattern.finditer(text)
        return [
            m for m in matches if len(_digits(m[0])) in self.digits and self.check(m[0])
        ]


def _digits(text: str) -> list[int]:
    return [int(char) for char in text if "0" <= char <= "9"]


def _has_valid_octets(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _passes_luhn(number: str) -> bool:
    digits = _digits(number)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


# Lookbehinds and possessive quantifiers avoid rescanning long runs without changing the matches.
DETECTORS = {
    "email": Detector(
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        )
    ),
    "ip": Detector(
        regex.compile(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}"),
        check=_has_valid_octets,
    ),
    "card": Detector(
        regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), range(13, 20), _passes_luhn
    ),
    "phone": Detector(regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), range(9, 16)),
}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``pii_spans`` with the ``kind``, ``start`` and ``end`` of each PII match in the text.

    Offsets are in code points of the original text, and ``end`` is exclusive. Detectors run on the
    original text, then on a normalised copy whose spans are mapped back; matches found only in the
    second pass are flagged as ``disguised``. Spans are ordered by kind (email, ip, card, phone),
    then start. Spans of different kinds may overlap, and an obfuscated span may extend a plain one.

    Each row is scanned independently and in full, in linear time and without a shuffle, so null or
    duplicate ids have no effect. Null or empty text has no spans, and empty input returns an empty
    DataFrame.
    """
    schema = "array<struct<kind string, start long, end long, disguised boolean>>"
    fields = zip(Span._fields, (pa.string(), pa.int64(), pa.int64(), pa.bool_()))
    arrow_type = pa.list_(pa.struct(fields))
    return docs.withColumn(
        "pii_spans", map_texts(lambda t: pa.array(_scan_texts(t), arrow_type), schema)
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each span found by ``find_personal_data`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and labelled with the first span's kind. Null text stays null.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact, texts.to_pylist(), _scan_texts(texts)), pa.string()
        )

    return docs.withColumn(
        "text", F.when(F.isnotnull("text"), map_texts(redact_batch, "string"))
    )


def find_spans(text: str, deobfuscate: bool = True) -> list[Span]:
    """Return the PII spans in a text, including obfuscated ones if ``deobfuscate`` is true."""
    normalised = normalise(text) if deobfuscate else NormalisedText(text, [])
    spans = []
    for kind, detector in DETECTORS.items():
        kind_spans = [Span(kind, *match.span(), False) for match in detector.find(text)]
        if normalised.text != text:
            kind_spans += _find_obfuscated_spans(kind, text, normalised, kind_spans)
        spans += sorted(kind_spans)
    return spans


def _scan_texts(texts: pa.Array) -> list[list[Span]]:
    masks = (
        pc.match_substring_regex(texts, pattern).to_pylist()
        for pattern in (PLAIN_PREFILTER, OBFUSCATION_PREFILTER)
    )
    return [
        (
            find_spans(text.as_py(), maybe_obfuscated)
            if maybe_plain or maybe_obfuscated
            else []
        )
        for text, maybe_plain, maybe_obfuscated in zip(texts, *masks)
    ]


def _find_obfuscated_spans(
    kind: str, text: str, normalised: NormalisedText, plain_spans: list[Span]
) -> list[Span]:
    detector, spans = DETECTORS[kind], []
    for match in detector.find(normalised.text):
        start, end = normalised.source_span(*match.span())
        insert_idx = bisect.bisect_right(
            plain_spans, start, key=lambda span: span.start
        )
        is_covered = insert_idx > 0 and plain_spans[insert_idx - 1].end >= end
        # Don't revalidate a complete plain number just because a word like "one" is next to it.
        trimmed = OUTER_DIGIT_WORDS.sub("", text[start:end])
        already_checked = (
            detector.pattern.fullmatch(trimmed)
            and len(_digits(trimmed)) in detector.digits
        )
        if not is_covered and not already_checked and _is_plausible(kind, match[0]):
            spans.append(Span(kind, start, end, True))
    return spans


def _is_plausible(kind: str, value: str) -> bool:
    """Reject false positives from normalisation, such as "3 @ 4.50" or a repeated digit word."""
    if kind == "email":
        tld = value.rpartition(".")[2]
        return len(tld) > 1 and tld.isalpha()
    return kind == "ip" or len(set(_digits(value))) > 1


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
