"""Detect benchmark contamination in documents with word-level fuzzy matching.

An item that allows k edits is split into k + 1 pieces. Each edit affects at most one piece, so
every match contains an unchanged piece. Documents are scanned for exact piece matches, and only
the window around each hit is verified, using the bit-parallel edit distance of Myers (1999).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.columns import chunks, map_texts, sanitized_text, temp_column_name
from pricelens.llm.tokens import ROLLING_BASE, Tokens, decode_texts, split_terms
from pricelens.operators.frames import union_all
from pricelens.operators.joins import broadcast_if_small
from pricelens.operators.ranking import running_totals
from pricelens.runtime import materialize

MATCH_FIELDS = ("item_id", "edits", "start", "end")
HASH_FILTER_SIZE = 1 << 20


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and benchmark block size.

    Texts are compared as lowercase alphanumeric words, ignoring case, punctuation and whitespace.
    In scripts without spaces, each character is a word. An edit inserts, deletes or substitutes a
    word, and an item allows ``edits_percent`` edits per 100 words, rounded down. Items shorter
    than ``min_words`` are skipped because they would match by chance. The benchmark is sent to
    executors in blocks of ``block_chars`` characters plus one item; each block costs one scan.
    """

    edits_percent: int = 20
    min_words: int = 4
    block_chars: int = 16_000_000

    def __post_init__(self):
        if (
            not 0 <= self.edits_percent < 100
            or min(self.min_words, self.block_chars) < 1
        ):
            raise ValueError(
                "edits_percent must be from 0 to 99, and the sizes positive"
            )


class PieceIndex(NamedTuple):
    """Search index for one block of benchmark items, with their pieces sorted by hash."""

    item_ids: list[int | None]
    item_words: list[np.ndarray]
    budgets: list[int]
    hashes: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    lengths: frozenset[int]
    sieve: np.ndarray


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig | None = None
) -> DataFrame:
    """Return one row per document and matching benchmark item (``item_id``, ``text``).

    Each row has ``doc_id``, ``item_id``, the ``edits`` of the best match (the earliest on ties),
    and its ``start`` and exclusive ``end`` code point offsets. Texts are never truncated. Null and
    empty texts and items match nothing, duplicate rows in either input count once, null ids are
    preserved, and other columns are ignored. The result is empty if either input is empty.
    """
    leaks_df = _find_leaks_by_row(docs_df, benchmark_df, config or MatchConfig())
    return leaks_df.select("key.doc_id", *MATCH_FIELDS).distinct()


def flag_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig | None = None
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and match details for each input row.

    ``n_items`` counts the matched items. ``item_id``, ``edits``, ``start`` and ``end`` describe
    the best match and are null for clean documents. Rows with the same id, including null, get
    the same result.
    """
    best_match = F.min(F.struct("edits", "item_id", "start", "end")).alias("closest")
    join_key = F.struct("doc_id").alias("key")
    leaks_by_doc = find_leaks(docs_df, benchmark_df, config).groupBy(join_key)
    flagged_df = docs_df.select(join_key).join(
        leaks_by_doc.agg(best_match, F.count("*").alias("n")), "key", "left"
    )
    return flagged_df.select(
        "key.doc_id",
        F.isnotnull("n").alias("contaminated"),
        F.coalesce("n", F.lit(0)).alias("n_items"),
        *(f"closest.{name}" for name in MATCH_FIELDS),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig | None = None
) -> DataFrame:
    """Drop rows whose own text has a ``find_leaks`` match, leaving the columns unchanged."""
    key_col = temp_column_name()
    leak_keys_df = _find_leaks_by_row(
        docs_df, benchmark_df, config or MatchConfig()
    ).select(F.col("key").alias(key_col))
    return docs_df.join(
        broadcast_if_small(leak_keys_df), _row_key() == F.col(key_col), "left_anti"
    )


def find_best_match_end(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end position of the pattern's best substring match in the text.

    One column of the edit distance matrix is stored as two bit vectors marking its positive and
    negative vertical deltas. Python's arbitrary-precision integers allow any pattern length.
    """
    match_masks = defaultdict(int)
    for i, word in enumerate(pattern):
        match_masks[word] |= 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    edits = len(pattern)
    best = (edits, 0)
    for end, word in enumerate(text, 1):
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        edits += bool(horiz_pos & last_bit) - bool(horiz_neg & last_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        best = min(best, (edits, end))
    return best


def _row_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _find_leaks_by_row(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig
) -> DataFrame:
    items_df = benchmark_df.select("item_id", sanitized_text().alias("text")).distinct()
    items_df = items_df.withColumn("chars", F.length("text") + 1)
    items_df = materialize(
        running_totals(items_df, ["item_id", F.xxhash64("text")], offset="chars")
    )
    last_offset = items_df.agg(F.max("offset")).first()[0] or 0

    schema = f"array<struct<{', '.join(f'{name} long' for name in MATCH_FIELDS)}>>"
    match_dfs = []
    for start in range(0, last_offset + 1, config.block_chars):
        block_df = items_df.filter(
            F.col("offset").between(start, start + config.block_chars - 1)
        )
        matches = map_texts(
            partial(_match_texts, index=_build_index(block_df.toArrow(), config)),
            schema,
        )
        match_dfs.append(
            materialize(docs_df.select(_row_key().alias("key"), F.inline(matches)))
        )
    return union_all(match_dfs)


def _build_index(block: pa.Table, config: MatchConfig) -> PieceIndex:
    item_words = []
    for texts in chunks(block["text"].combine_chunks()):
        words = split_terms(decode_texts(texts, lower=True))
        item_words += np.split(words.hashes, words.bounds[1:-1])
    word_counts = np.array([len(words) for words in item_words], np.int64)
    max_edits = word_counts * config.edits_percent // 100
    piece_counts = np.where(word_counts >= config.min_words, max_edits + 1, 0)

    item_idx = np.repeat(np.arange(len(word_counts)), piece_counts)
    piece_idx = (
        np.arange(len(item_idx)) - (np.cumsum(piece_counts) - piece_counts)[item_idx]
    )
    offsets = piece_idx * word_counts[item_idx] // piece_counts[item_idx]
    lengths = (piece_idx + 1) * word_counts[item_idx] // piece_counts[
        item_idx
    ] - offsets

    all_words = np.concatenate([np.empty(0, np.uint64), *item_words])
    starts = (np.cumsum(word_counts) - word_counts)[item_idx] + offsets
    hashes = np.zeros(len(item_idx), np.uint64)
    for step in range(lengths.max(initial=0)):
        is_active = lengths > step
        hashes[is_active] = (
            hashes[is_active] * ROLLING_BASE + all_words[starts[is_active] + step]
        )

    hash_filter = np.zeros(HASH_FILTER_SIZE, bool)
    hash_filter[_hash_filter_slots(hashes)] = True
    order = np.argsort(hashes)
    return PieceIndex(
        block["item_id"].to_pylist(),
        item_words,
        max_edits.tolist(),
        hashes[order],
        item_idx[order],
        offsets[order],
        frozenset(lengths.tolist()),
        hash_filter,
    )


def _hash_filter_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (HASH_FILTER_SIZE - 1)


def _match_texts(texts: pa.Array, index: PieceIndex) -> pa.Array:
    chars = decode_texts(texts, lower=True)
    words = split_terms(chars)
    matches = [[] for _ in range(len(texts))]
    for text_idx, hits in _find_piece_hits(words, index).items():
        word_slice = slice(*words.bounds[text_idx : text_idx + 2])
        starts = words.starts[word_slice] - chars.bounds[text_idx]
        ends = starts + words.lengths[word_slice]
        for item_idx, edits, start, stop in _verify_candidates(
            words.hashes[word_slice], hits, index
        ):
            matches[text_idx].append(
                (index.item_ids[item_idx], edits, starts[start], ends[stop - 1])
            )
    return pa.array(
        matches, pa.list_(pa.struct([(name, pa.int64()) for name in MATCH_FIELDS]))
    )


def _find_piece_hits(
    words: Tokens, index: PieceIndex
) -> dict[int, dict[range, list[int]]]:
    """Return exact piece hits as ``{text index: {range of same-hash pieces: word positions}}``."""
    hits = defaultdict(lambda: defaultdict(list))
    rolling_hashes = np.zeros(len(words.hashes) + 1, np.uint64)
    for length in range(1, max(index.lengths, default=0) + 1):
        rolling_hashes = rolling_hashes[:-1] * ROLLING_BASE + words.hashes[length - 1 :]
        if length not in index.lengths:
            continue
        candidates = np.flatnonzero(index.sieve[_hash_filter_slots(rolling_hashes)])
        starts, stops = (
            index.hashes.searchsorted(rolling_hashes[candidates], side)
            for side in ("left", "right")
        )
        text_indices = words.owners[candidates]
        lookups = np.stack(
            [text_indices, starts, stops, candidates - words.bounds[text_indices]],
            axis=1,
        )
        for text_idx, start, stop, position in lookups[starts < stops].tolist():
            hits[text_idx][range(start, stop)].append(position)
    return hits


def _verify_candidates(
    words: np.ndarray, hits: dict[range, list[int]], index: PieceIndex
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (item index, edits, start word, end word) for a text's matches within the edit limit.

    Overlapping candidate windows are merged to avoid rescanning words for the same item.
    """
    anchors = defaultdict(list)
    for pieces, positions in hits.items():
        for piece in pieces:
            anchors[int(index.items[piece])].append(
                (int(index.offsets[piece]), positions)
            )

    for item_idx, item_anchors in sorted(anchors.items()):
        pattern = index.item_words[item_idx].tolist()
        max_edits = index.budgets[item_idx]
        windows = []
        for item_start in sorted(
            {pos - offset for offset, positions in item_anchors for pos in positions}
        ):
            start = max(item_start - max_edits, 0)
            if windows and start <= windows[-1][1]:
                start = windows.pop()[0]
            windows.append((start, item_start + len(pattern) + max_edits))

        best = (max_edits + 1, 0)
        for start, stop in windows:
            edits, end = find_best_match_end(pattern, words[start:stop].tolist())
            best = min(best, (edits, start + end))
        edits, end = best
        if edits <= max_edits:
            reversed_words = words[max(end - len(pattern) - max_edits, 0) : end][
                ::-1
            ].tolist()
            yield item_idx, edits, end - find_best_match_end(
                pattern[::-1], reversed_words
            )[1], end
