"""Quality rules based on the fraction of a text covered by duplicate n-grams and lines."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.columns import map_texts, struct_array
from pricelens.llm.tokens import (
    ROLLING_BASE,
    Characters,
    Tokens,
    decode_texts,
    mix64,
    split_lines,
    split_words,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Inclusive thresholds that a text must meet to pass the quality filter.

    Coverage is a fraction of the characters in words. N-gram coverage counts every occurrence of
    a repeated n-gram, while line coverage excludes the first occurrence. The defaults allow for
    a short text that starts and ends with the same line.
    """

    min_words: int = 50
    max_repeat_words_percent: int = 50
    max_line_coverage: float = 0.3
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {4: 0.5, 6: 0.45, 8: 0.42, 10: 0.4, 20: 0.3}
    )
    max_symbols_per_word: float = 0.25

    def __post_init__(self):
        if min(self.max_ngram_coverage, default=2) < 2:
            raise ValueError("an n-gram has at least two words")


def assess_quality(docs: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """Add repetition metrics, rule violations and a ``kept`` flag to each document.

    Words are split on ASCII whitespace and compared exactly. The count columns are ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier
    line) and ``n_repeat_words`` (words in trigrams that occur more than once).
    ``base_failed`` is true if a text is too short or has too many repeated words.

    Each row is evaluated independently on its full text, without a shuffle, so null or duplicate
    ids have no effect. Empty input gives an empty result. A null or empty text scores 0 on every
    metric and fails as too short.
    """
    return docs.withColumns(_quality_columns(rules or QualityRules()))


def filter_by_quality(docs: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with their columns unchanged."""
    return docs.filter(_quality_columns(rules or QualityRules())["kept"])


def _quality_columns(rules: QualityRules) -> dict[str, Column]:
    lengths = sorted(rules.max_ngram_coverage)
    limits = {"line_coverage": rules.max_line_coverage}
    limits |= {f"ngram_coverage_{n}": rules.max_ngram_coverage[n] for n in lengths}
    schema = [
        *(f"{name} long" for name in COUNT_COLUMNS),
        *(f"{name} double" for name in limits),
    ]
    metrics = map_texts(partial(_compute_metrics, lengths=lengths), ", ".join(schema))

    n_words = metrics["n_words"]
    violations = {
        "too_short": n_words < rules.min_words,
        "repeat_words": 100 * metrics["n_repeat_words"]
        > rules.max_repeat_words_percent * n_words,
        **{name: metrics[name] > limit for name, limit in limits.items()},
        "symbols": metrics["n_symbols"] > rules.max_symbols_per_word * n_words,
    }
    reasons = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in violations.items()))
    )
    return {
        **{name: metrics[name] for name in COUNT_COLUMNS},
        "base_failed": violations["too_short"] | violations["repeat_words"],
        "kept": ~F.greatest(*violations.values()),
        **{name: metrics[name] for name in limits},
        "broken_rules": F.array_join(reasons, ","),
    }


def _compute_metrics(texts: pa.Array, lengths: list[int]) -> pa.StructArray:
    chars = decode_texts(texts)
    words = split_words(chars)
    word_chars = words.per_text(words.lengths)
    repeat_masks = mark_repeated_words(words, {REPEAT_WINDOW, *lengths})
    in_repeated_line, is_line_start = mark_repeated_lines(chars, words)
    symbols = np.flatnonzero(
        chars.classify(lambda alphabet: np.isin(alphabet, list(SYMBOLS)))
    )

    def compute_coverage(mask: np.ndarray) -> np.ndarray:
        return words.per_text(words.lengths * mask) / np.maximum(word_chars, 1)

    return struct_array(
        n_words=np.diff(words.bounds),
        word_chars=word_chars,
        n_symbols=np.diff(np.searchsorted(symbols, chars.bounds)),
        n_dup_lines=words.per_text(in_repeated_line & is_line_start),
        n_repeat_words=words.per_text(repeat_masks[REPEAT_WINDOW]),
        line_coverage=compute_coverage(in_repeated_line),
        **{f"ngram_coverage_{n}": compute_coverage(repeat_masks[n]) for n in lengths},
    )


def mark_repeated_words(
    words: Tokens, lengths: Collection[int]
) -> dict[int, np.ndarray]:
    """For each length n, return a mask of the words in n-grams that repeat within their text.

    Each n-gram's rolling hash extends the hash of its first n - 1 words. An n-gram can only repeat
    if that prefix does, so few candidates are left to sort after the first iteration.
    """
    masks = {n: np.zeros(len(words.hashes), bool) for n in lengths}
    text_end = words.bounds[words.owners + 1]
    starts = np.arange(len(words.hashes))
    ngram_hashes = words.hashes + mix64(np.arange(len(words.bounds)))[words.owners]
    for n in range(2, max(lengths) + 1):
        in_bounds = starts + n <= text_end[starts]
        starts = starts[in_bounds]
        ngram_hashes = (
            ngram_hashes[in_bounds] * ROLLING_BASE + words.hashes[starts + n - 1]
        )
        is_duplicate = _is_duplicated(ngram_hashes)
        starts = starts[is_duplicate]
        ngram_hashes = ngram_hashes[is_duplicate]
        if n in masks:
            for offset in range(n):
                masks[n][starts + offset] = True
    return masks


def mark_repeated_lines(
    chars: Characters, words: Tokens
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the words in duplicate lines and of the words that start a line.

    A line is a duplicate if it equals an earlier line of the same text.
    """
    lines = split_lines(chars)
    line_indices = np.searchsorted(lines.starts, words.starts, "right") - 1
    return (
        ~mark_first_occurrences(lines)[line_indices],
        np.diff(line_indices, prepend=-1) > 0,
    )


def mark_first_occurrences(tokens: Tokens) -> np.ndarray:
    """Return a mask of the first occurrence of each token within its text."""
    is_first = np.zeros(len(tokens.hashes), bool)
    is_first[np.unique(tokens.hashes + mix64(tokens.owners), return_index=True)[1]] = (
        True
    )
    return is_first


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    same_as_next = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[same_as_next]] = is_duplicate[order[same_as_next + 1]] = True
    return is_duplicate
