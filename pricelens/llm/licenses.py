"""Licence detection by TF-IDF cosine similarity, with inheritance from ancestor folders."""

import re
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.columns import map_texts
from pricelens.llm.license_templates import PROPRIETARY, default_templates
from pricelens.llm.salting import lookup_join
from pricelens.llm.tokens import NEWLINE, ROLLING_BASE, decode_texts, split_terms
from pricelens.runtime import materialize

MIN_SIMILARITY = 0.8
UNRECOGNISED = "NOASSERTION"
LICENSE_FILE_PATTERN = r"(?i)(^|/)(licen[sc]e|copying|unlicense)([-_][^/.]*(\.[0-9]+)*)?(\.(txt|md|rst|lesser))?\z"

# Every notice contains one of these keywords, so only the passages around them are scored.
LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[sc]|copyright|rights\W+reserved|public\W+domain|\bcc(0|\W+by)\b"
)
# Maximum run of non-template words within a notice, such as the copyright holder's name.
MAX_GAP = 8

MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "similarity": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


class TemplateIndex(NamedTuple):
    """Inverted index of the templates' L2-normalised TF-IDF vectors.

    Term ``i`` occurs in ``templates[bounds[i]:bounds[i + 1]]``; ``weights`` is a parallel array.
    ``idf`` has one more entry than ``terms``, for out-of-vocabulary terms.
    """

    licenses: list[str]
    norms: np.ndarray
    terms: np.ndarray
    idf: np.ndarray
    bounds: np.ndarray
    templates: np.ndarray
    weights: np.ndarray


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Resolve the declared or inherited licence of each file (``doc_id``, ``path``, ``text``).

    The output has ``doc_id``, ``path`` and ``is_license_file``, plus ``own_license``,
    ``similarity``, ``start`` and ``end`` from ``match_license``. A file without a notice inherits
    its ``license`` from the nearest ancestor folder with a licence file, recorded in
    ``inherited_from`` (the empty string for the root). Multiple licences in a folder are joined
    with AND. An unrecognised licence file yields NOASSERTION, to avoid inheriting a more permissive
    licence from higher up.

    Texts are scanned in full and never shuffled. Null or empty text has no notice, and a null path
    has no folder; empty and ``.`` path segments are ignored. Duplicate rows are preserved, other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    segments = F.array_remove(F.array_remove(F.split("path", "/"), ""), ".")
    folder = F.array_join(
        F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0))), "/"
    )
    match = match_license(templates, min_similarity)
    scanned_df = materialize(
        files.select(
            "doc_id",
            "path",
            folder.alias("folder"),
            F.col("path")
            .rlike(LICENSE_FILE_PATTERN)
            .eqNullSafe(True)
            .alias("is_license_file"),
            match["license"].alias("own_license"),
            *(match[name].alias(name) for name in ("similarity", "start", "end")),
        )
    )
    own_license = F.coalesce(
        "own_license", F.when(F.col("is_license_file"), UNRECOGNISED)
    )
    declared_df = (
        scanned_df.filter("is_license_file")
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(
            F.array_join(F.sort_array(F.collect_set(own_license)), " AND ").alias(
                "declared"
            )
        )
    )
    inherited_df = _nearest_declarations(
        scanned_df.select("folder").distinct(), declared_df
    )
    return lookup_join(
        scanned_df, materialize(inherited_df), "folder", "doc_id", "left"
    ).select(
        "doc_id",
        "path",
        F.coalesce(own_license, "declared").alias("license"),
        F.when(own_license.isNull(), F.col("ancestor")).alias("inherited_from"),
        *scanned_df.drop("doc_id", "path", "folder").columns,
    )


def match_license(
    templates: Sequence[tuple[str, str]] | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> Column:
    """Return the best match in ``text`` (``license``, ``similarity``, ``start``, ``end``), or null.

    The full text (for licence files) and candidate headers at any position are compared with the
    (licence, text) ``templates`` by cosine similarity of sparse unigram and bigram TF-IDF vectors.
    Each passage is assigned its most similar template. Of those that reach ``min_similarity``, the
    one matching the most template text is returned, with ties broken by earliest position.
    """
    index = index_templates(default_templates() if templates is None else templates)
    schema = "license string, similarity double, start long, end long"
    return map_texts(
        partial(_match_texts, index=index, min_similarity=min_similarity), schema
    )


def index_templates(templates: Sequence[tuple[str, str]]) -> TemplateIndex:
    """Build the TF-IDF index. IDF is computed over licences, so files are scored independently."""
    licenses = [license_id for license_id, _ in templates]
    texts = pa.array([text for _, text in templates], pa.string())
    if not pc.all(pc.match_substring_regex(texts, LICENSE_KEYWORD_PATTERN)).as_py():
        raise ValueError(
            f"there must be templates, and each must match {LICENSE_KEYWORD_PATTERN}"
        )
    words = split_terms(decode_texts(texts, lower=True))
    vectors = [
        _term_frequencies(hashes)
        for hashes in np.split(words.hashes, words.bounds[1:-1])
    ]
    template_ids = np.repeat(
        np.arange(len(vectors)), [len(terms) for terms, _ in vectors]
    )
    terms, term_ids = np.unique(
        np.concatenate([t for t, _ in vectors]), return_inverse=True
    )

    unique_licenses, license_idx = np.unique(licenses, return_inverse=True)
    doc_freqs = np.bincount(
        np.unique(np.stack([term_ids, license_idx[template_ids]]), axis=1)[0]
    )
    idf = 1 + np.log((1 + len(unique_licenses)) / (1 + np.append(doc_freqs, 1)))
    weights = (
        np.concatenate([frequencies for _, frequencies in vectors]) * idf[term_ids]
    )
    norms = np.sqrt(np.bincount(template_ids, weights**2))

    order = np.argsort(term_ids, kind="stable")
    bounds = np.searchsorted(term_ids[order], np.arange(len(terms) + 1))
    normed = weights / norms[template_ids]
    return TemplateIndex(
        licenses, norms, terms, idf, bounds, template_ids[order], normed[order]
    )


def cosine_similarities(word_hashes: np.ndarray, index: TemplateIndex) -> np.ndarray:
    """Return the cosine similarity between a passage, given as word hashes, and each template."""
    terms, frequencies = _term_frequencies(word_hashes)
    term_ids = _lookup_term_ids(terms, index)
    weights = frequencies * index.idf[term_ids]
    in_vocab = term_ids < len(index.terms)
    stops = index.bounds[term_ids[in_vocab] + 1]
    lengths = stops - index.bounds[term_ids[in_vocab]]
    postings = np.arange(lengths.sum()) + np.repeat(stops - np.cumsum(lengths), lengths)
    products = np.repeat(weights[in_vocab], lengths) * index.weights[postings]
    dot_products = np.bincount(index.templates[postings], products, len(index.licenses))
    return dot_products / np.linalg.norm(weights)


def _nearest_declarations(folders_df: DataFrame, declared_df: DataFrame) -> DataFrame:
    """Find the deepest ancestor that declares a licence, joining per folder instead of per file."""
    segments = F.array_remove(F.split("folder", "/"), "")
    depths = F.sequence(F.lit(0), F.array_size(segments))
    ancestors = F.transform(
        depths, lambda depth: F.array_join(F.slice(segments, 1, depth), "/")
    )
    ancestors_df = folders_df.select(
        "folder", F.posexplode(ancestors).alias("depth", "ancestor")
    )
    return (
        lookup_join(
            ancestors_df, materialize(declared_df), "ancestor", spread_by="folder"
        )
        .groupBy("folder")
        .agg(
            *(F.max_by(name, "depth").alias(name) for name in ("ancestor", "declared"))
        )
    )


def _bigram_hashes(words: np.ndarray) -> np.ndarray:
    return words[:-1] * ROLLING_BASE + words[1:]


def _term_frequencies(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    terms, counts = np.unique(
        np.concatenate([words, _bigram_hashes(words)]), return_counts=True
    )
    return terms, 1 + np.log(counts)


def _lookup_term_ids(terms: np.ndarray, index: TemplateIndex) -> np.ndarray:
    term_ids = np.searchsorted(index.terms, terms)
    return np.where(
        index.terms.take(term_ids, mode="clip") == terms, term_ids, len(index.terms)
    )


def _candidate_passages(
    words: np.ndarray,
    line_numbers: np.ndarray,
    keyword_idx: np.ndarray,
    index: TemplateIndex,
) -> list[list[int]]:
    """Return word ranges containing a keyword: the full text, lines and template bigram runs."""
    line_starts = np.flatnonzero(np.diff(line_numbers, prepend=-1))
    starts = [[0], line_starts]
    stops = [[len(words)], line_starts[1:], [len(words)]]
    hits = np.flatnonzero(
        _lookup_term_ids(_bigram_hashes(words), index) < len(index.terms)
    )
    for max_distance in (1, MAX_GAP + 2):
        starts.append(hits[np.diff(hits, prepend=-np.inf) > max_distance])
        stops.append(hits[np.diff(hits, append=np.inf) > max_distance] + 2)
    ranges = np.stack([np.concatenate(starts), np.concatenate(stops)], axis=1)
    keywords_before = np.searchsorted(keyword_idx, ranges)
    return np.unique(
        ranges[keywords_before[:, 0] < keywords_before[:, 1]], axis=0
    ).tolist()


def _match_texts(
    texts: pa.Array, index: TemplateIndex, min_similarity: float
) -> pa.Array:
    matches = [None] * len(texts)
    for row in np.flatnonzero(pc.match_substring_regex(texts, LICENSE_KEYWORD_PATTERN)):
        chars = decode_texts(texts[row : row + 1], lower=True)
        words = split_terms(chars)
        line_numbers = np.searchsorted(
            np.flatnonzero(chars.points == NEWLINE), words.starts
        )
        keyword_starts = [
            m.start() for m in re.finditer(LICENSE_KEYWORD_PATTERN, texts[row].as_py())
        ]
        keyword_idx = np.searchsorted(words.starts, keyword_starts, "right") - 1
        best_priority = (False, 0.0)
        for start, stop in _candidate_passages(
            words.hashes, line_numbers, keyword_idx, index
        ):
            scores = cosine_similarities(words.hashes[start:stop], index).round(6)
            best_idx = scores.argmax()
            license_id = index.licenses[best_idx]
            priority = (
                license_id != PROPRIETARY,
                scores[best_idx] * index.norms[best_idx],
            )
            if scores[best_idx] >= min_similarity and priority > best_priority:
                best_priority = priority
                end = words.starts[stop - 1] + words.lengths[stop - 1]
                matches[row] = (license_id, scores[best_idx], words.starts[start], end)
    return pa.array(matches, MATCH_TYPE)
