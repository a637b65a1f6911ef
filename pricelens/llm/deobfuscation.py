"""Transducers that deobfuscate identifiers and track offsets back to the original text."""

from __future__ import annotations

import bisect
import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import regex

# The digits 0 to 9 in English, German, French and Spanish.
SPELLED_DIGITS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
WORD_TO_DIGIT = {
    word: str(digit) for row in SPELLED_DIGITS for digit, word in enumerate(row.split())
}

# Cyrillic letters, Greek letters and punctuation, mapped to their ASCII lookalikes.
HOMOGLYPHS = {
    **dict(
        zip("аеорсухіјѕԁһԛԝАВЕКМНОРСТХІЈЅ", "aeopcyxijsdhqwABEKMHOPCTXIJS", strict=True)
    ),
    **dict(zip("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX", strict=True)),
    **dict(zip("‐‑‒–−。", "-----.", strict=True)),
}

DIGIT_WORD = f"(?:{'|'.join(WORD_TO_DIGIT)})"
DIGIT_SEPARATOR = "[ ,-]{1,3}"
BRACKETED_AT = r"[\[({<] ?(?:at|@) ?[\])}>]"
BRACKETED_DOT = r"[\[({<] ?(?:dot|\.) ?[\])}>]"
OBFUSCATED_DOT = rf"(?: ?{BRACKETED_DOT} ?|[ _-]dot[ _-])"
DOMAIN_LABEL = "[a-z0-9-]{1,63}"


class Edit(NamedTuple):
    """A span of a transducer's output and the input span it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """Rewrites every match of a pattern and records the edits, leaving other text unchanged."""

    pattern: regex.Pattern
    rewrite: Callable[[regex.Match], str]

    def run(self, text: str) -> tuple[str, list[Edit]]:
        edits: list[Edit] = []

        def rewrite_and_record(match: regex.Match) -> str:
            replacement = self.rewrite(match)
            start = match.start() + (
                edits[-1].end - edits[-1].source_end if edits else 0
            )
            edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(rewrite_and_record, text), edits


class NormalisedText(NamedTuple):
    """Deobfuscated text and the edits applied by each transducer pass."""

    text: str
    passes: list[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the non-empty span ``text[start:end]`` back to its span in the original text."""
        for edits in reversed(self.passes):
            start = _source_span(edits, start)[0]
            end = _source_span(edits, end - 1)[1]
        return start, end


def _build_transducer(
    *alternatives: str, rewrite: Callable[[regex.Match], str]
) -> Transducer:
    return Transducer(regex.compile("|".join(alternatives), regex.IGNORECASE), rewrite)


TRANSDUCERS = (
    _build_transducer(r"\p{Cf}+", rewrite=lambda match: ""),
    _build_transducer(rf"\bplus (?={DIGIT_WORD}\b)", rewrite=lambda match: "+"),
    _build_transducer(
        rf"\b({DIGIT_WORD})\b(?:{DIGIT_SEPARATOR}(?={DIGIT_WORD}\b))?",
        rewrite=lambda match: WORD_TO_DIGIT.get(match[1].lower(), match[0]),
    ),
    _build_transducer(
        rf" ?{BRACKETED_AT} ?",
        " @ ",
        # Treat a bare "at" as a normal word unless it is uppercase or precedes an obfuscated domain.
        rf"(?-i: AT (?={DOMAIN_LABEL}\.[a-z]))",
        rf"[ _-]at[ _-](?!(?:the|an?|this|that) )(?=(?:{DOMAIN_LABEL}\.){{0,8}}{DOMAIN_LABEL}{OBFUSCATED_DOT})",
        rewrite=lambda match: "@",
    ),
    _build_transducer(
        rf"(?<=[a-z0-9]){OBFUSCATED_DOT}(?=[a-z0-9])", rewrite=lambda match: "."
    ),
)


def normalise(text: str) -> NormalisedText:
    """Fold homoglyphs, strip invisible characters, and decode spelled-out digits, "at" and "dot"."""
    text, passes = fold_homoglyphs(text), []
    for transducer in TRANSDUCERS:
        text, edits = transducer.run(text)
        passes.append(edits)
    return NormalisedText(text, passes)


def fold_homoglyphs(text: str) -> str:
    """Replace homoglyphs with their single-character ASCII equivalents, preserving offsets."""
    replacements = {
        ord(char): folded
        for char in set(text)
        if (folded := _ascii_equivalent(char)) != char
    }
    return text.translate(replacements) if replacements else text


def _ascii_equivalent(char: str) -> str:
    if char.isascii():
        return char
    if char.isdecimal():
        return str(int(char))
    folded = HOMOGLYPHS.get(char) or unicodedata.normalize("NFKC", char)
    return folded if len(folded) == 1 and folded.isascii() else char


def _source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the input span that produced the transducer's output character at ``position``."""
    num_preceding = bisect.bisect_right(edits, position, key=lambda edit: edit.start)
    edit = edits[num_preceding - 1] if num_preceding else Edit(0, 0, 0, 0)
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_position = edit.source_end + position - edit.end
    return source_position, source_position + 1
