"""Vectorized tokenization of text batches into hashed words, terms or lines."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ROLLING_BASE = np.uint64(0x9E3779B97F4A7C15)
NEWLINE = ord("\n")

# Code point ranges of scripts without spaces between words: Thai and Lao, kana, Han.
UNSPACED_SCRIPTS = (
    (0x0E00, 0x0F00),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0x20000, 0x32400),
)


class Characters(NamedTuple):
    """Concatenated code points of a batch of texts, each terminated by a newline."""

    points: np.ndarray
    bounds: np.ndarray

    def classify(self, func: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Map a string function over the code points, evaluating each distinct character once."""
        non_latin1 = np.unique(self.points[self.points > 0xFF])
        alphabet = np.concatenate([np.arange(0x100, dtype="<u4"), non_latin1])
        values = func(alphabet.view("<U1"))
        lookup = np.zeros(alphabet[-1] + 1, values.dtype)
        lookup[alphabet] = values
        return lookup.take(self.points)


class Tokens(NamedTuple):
    """Token spans for a batch. Text ``i`` has tokens ``bounds[i]`` up to ``bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token integers or booleans for each text."""
        return np.diff(
            np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[self.bounds]
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers uniformly to 64 bits using the SplitMix64 constants."""
    mixed = (values.astype(np.uint64) + np.uint64(1)) * ROLLING_BASE
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def decode_texts(texts: pa.Array, lower: bool = False) -> Characters:
    """Decode texts to code points. Lowercasing preserves length, so source offsets stay valid."""
    strings = (pc.utf8_lower(texts) if lower else texts).to_pylist()
    code_points = np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le"), "<u4")
    return Characters(
        code_points, np.cumsum([0, *(len(string) + 1 for string in strings)])
    )


def split_words(chars: Characters) -> Tokens:
    """Split texts into words on ASCII whitespace."""
    code_points = chars.points
    return _tokenize(
        chars, (code_points != 0x20) & ((code_points < 0x09) | (code_points > 0x0D))
    )


def split_lines(chars: Characters) -> Tokens:
    """Split texts into non-empty lines."""
    return _tokenize(chars, chars.points != NEWLINE)


def split_terms(chars: Characters) -> Tokens:
    """Split texts into alphanumeric runs, or single characters in scripts without spaces."""
    return _tokenize(
        chars, chars.classify(np.strings.isalnum), chars.classify(_is_term_char)
    )


def _is_term_char(alphabet: np.ndarray) -> np.ndarray:
    code_points = alphabet.view("<u4")
    unspaced = [
        (code_points >= start) & (code_points < stop)
        for start, stop in UNSPACED_SCRIPTS
    ]
    return np.strings.isalnum(alphabet) & ~np.any(unspaced, axis=0)


def _tokenize(
    chars: Characters, mask: np.ndarray, can_merge: np.ndarray | None = None
) -> Tokens:
    can_merge = mask if can_merge is None else can_merge
    is_token_start = mask.copy()
    is_token_start[1:] &= ~(can_merge[1:] & can_merge[:-1])
    char_indices = np.flatnonzero(mask)
    token_offsets = np.flatnonzero(is_token_start.take(char_indices))
    lengths = np.diff(token_offsets, append=len(char_indices))

    # Each position in a token gets its own pseudorandom factor to avoid systematic hash collisions.
    factors = mix64(np.arange(lengths.max(initial=0)))
    products = factors.take(
        np.arange(len(char_indices)) - np.repeat(token_offsets, lengths)
    )
    products *= chars.points.take(char_indices) + 1
    hashes = mix64(np.add.reduceat(products, token_offsets))

    starts = char_indices[token_offsets]
    bounds = np.searchsorted(starts, chars.bounds)
    text_indices = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return Tokens(hashes, starts, lengths, text_indices, bounds)
