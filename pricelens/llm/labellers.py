"""Heuristic labelling functions that cast noisy, correlated votes on text quality."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pricelens.llm.repetition import (
    mark_first_occurrences,
    mark_repeated_lines,
    mark_repeated_words,
)
from pricelens.llm.tokens import Tokens, decode_texts, split_words

BAD, ABSTAIN, GOOD = 0, 1, 2

# Character class bit flags. Uncased letters are treated as lowercase.
LOWER, UPPER, DIGIT, STOP, PAUSE, SYMBOL, OTHER = (1 << bit for bit in range(7))
SENTENCE_TERMINATORS = ".!?…。！？؟।"
INNER_PUNCTUATION = ",;:'\"()-–—‘’“”«»¿¡、，"
SYMBOLS = "#$%&*+/<=>@[\\]^_`{|}~"


class Labeller(NamedTuple):
    """Metric thresholds: vote GOOD at or beyond ``good``, BAD at or beyond ``bad``, or abstain."""

    measure: str
    good: float
    bad: float


LABELLERS = (
    Labeller("symbol_words", good=0.05, bad=0.2),
    Labeller("capital_words", good=0.1, bad=0.3),
    Labeller("plain_words", good=0.85, bad=0.7),
    Labeller("sentence_lines", good=0.95, bad=0.5),
    Labeller("repeated_trigrams", good=0.2, bad=0.35),
    Labeller("repeated_passages", good=0.1, bad=0.25),
    Labeller("vocabulary", good=0.9, bad=0.86),
    Labeller("fresh_prose", good=0.75, bad=0.62),
)


class WordFeatures(NamedTuple):
    """Tokens and per-word features for a chunk of texts, used by the labellers and the scorer."""

    words: Tokens
    kinds: np.ndarray
    last_kind: np.ndarray
    non_letters: np.ndarray
    in_trigram: np.ndarray
    in_passage: np.ndarray
    opens_line: np.ndarray


def extract_word_features(texts: pa.Array) -> WordFeatures:
    chars = decode_texts(texts)
    char_classes = chars.classify(_classify_chars)
    words = split_words(chars)
    non_letter_idx = np.flatnonzero(char_classes & (DIGIT | STOP | PAUSE | SYMBOL))
    repeated = mark_repeated_words(words, (3, 10))
    in_repeated_line, is_line_start = mark_repeated_lines(chars, words)
    return WordFeatures(
        words,
        kinds=np.bitwise_or.reduceat(char_classes, words.starts),
        last_kind=char_classes[words.starts + words.lengths - 1],
        non_letters=np.diff(
            np.searchsorted(non_letter_idx, words.starts), append=len(non_letter_idx)
        ),
        in_trigram=repeated[3],
        in_passage=repeated[10] | in_repeated_line,
        opens_line=is_line_start,
    )


def cast_votes(texts: pa.Array) -> np.ndarray:
    """Return a (texts, labellers) vote matrix. All labellers abstain on texts with no words."""
    features = extract_word_features(texts)
    metrics = _compute_metrics(features)
    votes = np.full((len(texts), len(LABELLERS)), ABSTAIN, np.int8)
    for column, (name, good_threshold, bad_threshold) in enumerate(LABELLERS):
        scaled_metric = (metrics[name] - bad_threshold) / (
            good_threshold - bad_threshold
        )
        votes[scaled_metric >= 1, column] = GOOD
        votes[scaled_metric <= 0, column] = BAD
    votes[np.diff(features.words.bounds) == 0] = ABSTAIN
    return votes


def _classify_chars(alphabet: np.ndarray) -> np.ndarray:
    class_masks = {
        UPPER: np.strings.isupper(alphabet),
        LOWER: np.strings.isalpha(alphabet),
        DIGIT: np.strings.isdigit(alphabet),
        STOP: np.isin(alphabet, list(SENTENCE_TERMINATORS)),
        PAUSE: np.isin(alphabet, list(INNER_PUNCTUATION)),
        SYMBOL: np.isin(alphabet, list(SYMBOLS)),
        OTHER: ~np.strings.isspace(alphabet),
    }
    return np.select(list(class_masks.values()), list(class_masks)).astype(np.uint8)


def _compute_metrics(features: WordFeatures) -> dict[str, np.ndarray]:
    words, classes = features.words, features.kinds
    n_words = np.diff(words.bounds)
    case_flags = classes & (LOWER | UPPER)
    few_non_letters = features.non_letters <= 1 + words.lengths // 8
    is_plain = (case_flags > 0) & (classes & SYMBOL == 0) & few_non_letters
    line_ends = np.flatnonzero(np.roll(features.opens_line, -1))
    masks = {
        "symbol_words": classes & SYMBOL > 0,
        "capital_words": (case_flags == UPPER)
        & (words.lengths - features.non_letters > 1),
        "plain_words": is_plain,
        "sentence_lines": (classes[line_ends] & STOP > 0)[
            np.cumsum(features.opens_line) - 1
        ],
        "repeated_trigrams": features.in_trigram,
        "repeated_passages": features.in_passage,
        "fresh_prose": is_plain & (classes & LOWER > 0) & ~features.in_trigram,
    }
    ratios = {
        name: words.per_text(mask) / np.maximum(n_words, 1)
        for name, mask in masks.items()
    }
    # Vocabulary grows as a power of text length (Heaps' law), so length barely affects this ratio.
    n_distinct = words.per_text(mark_first_occurrences(words))
    return {**ratios, "vocabulary": np.log(n_distinct + 2) / np.log(n_words + 2)}
