"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one voting with linear SVMs. Each within-family SVM is trained on only its
two languages, so its weights focus on the few features that distinguish related languages.
"""

import itertools
import math
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.columns import CHUNK_BYTES, map_texts, struct_array
from pricelens.llm.linear import (
    FEATURE_BITS,
    bounded_sample,
    count_features,
    fit_svm,
    sqrt_normalize,
    sparse_rows,
)
from pricelens.llm.tokens import decode_texts
from pricelens.runtime import materialize

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 1000
MAX_LANGUAGES = 500
# The full model is sent to every task and takes 64 MB at this limit.
MAX_PAIRS = 2000

# ISO 639-1 codes of languages that are easily confused, by family.
FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "indo-iranian": ("as", "bn", "fa", "gu", "hi", "mr", "ne", "pa", "ps", "ur"),
    "austronesian": ("id", "jv", "ms", "su", "tl"),
}
UNLISTED_FAMILY = "other"

# Odd multipliers that hash the first, second and third letter of an n-gram.
CHAR_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


class OneVsOneClassifier(NamedTuple):
    """Class labels and one weight vector per pair; a positive margin favours the first class."""

    candidates: list[str]
    weights: np.ndarray


class LanguageModel(NamedTuple):
    families: OneVsOneClassifier
    within: dict[str, OneVsOneClassifier]
    feature_bits: int


def train_language_model(
    labelled_docs: DataFrame,
    families: Mapping[str, Iterable[str]] = FAMILIES,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    feature_bits: int = FEATURE_BITS,
) -> LanguageModel:
    """Train a language classifier on up to ``sample_per_language`` full texts per ``lang``.

    The pairwise SVMs are fitted in parallel tasks. Languages missing from ``families`` are grouped
    into one family. Rows with a null language or no letters are ignored, duplicate rows are kept,
    and ids only affect which rows are sampled. If there are no usable rows, the model contains no
    languages.
    """
    docs = labelled_docs.select(
        "doc_id", "text", F.col("lang").cast("string").alias("label")
    )
    sample = materialize(bounded_sample(docs, sample_per_language))
    sample = sample.filter(F.col("text").rlike(r"\p{L}"))
    languages = [
        row.label for row in sample.select("label").distinct().head(MAX_LANGUAGES + 1)
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    family_by_lang = {
        lang: family for family, langs in families.items() for lang in langs
    }
    by_family: dict[str, list[str]] = {}
    for lang in sorted(languages):
        by_family.setdefault(family_by_lang.get(lang, UNLISTED_FAMILY), []).append(lang)

    class_maps = [
        by_family,
        *({lang: [lang] for lang in langs} for langs in by_family.values()),
    ]
    if sum(math.comb(len(classes), 2) for classes in class_maps) > MAX_PAIRS:
        raise ValueError(f"more than {MAX_PAIRS} pairs to fit; list smaller families")
    family_clf, *language_clfs = _fit_classifiers(sample, class_maps, feature_bits)
    return LanguageModel(family_clf, dict(zip(by_family, language_clfs)), feature_bits)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``family`` and a ``score`` from 0 to 1, based only on the full text.

    The class with the most pairwise votes is chosen, with ties broken by total margin and then by
    language name. The score is the product, over both stages, of the probability implied by the
    chosen class's smallest margin. Null or empty text, text with no letters, or a model with no
    languages yields ``und``, a null family and score 0. Rows are classified independently, without
    a shuffle. Empty input returns an empty DataFrame.
    """
    schema = "lang_pred string, score double, family string"
    prediction = map_texts(partial(_predict, model=model), schema)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "family")}
    )


def letter_ngrams(texts: pa.Array, bits: int) -> np.ndarray:
    """Return unit vectors of hashed lowercase letter 1- to 3-grams, padded at word boundaries."""
    chars = decode_texts(texts, lower=True)
    letters = chars.points * chars.classify(np.strings.isalpha)
    padded = np.pad(letters, 1)
    counts = np.zeros((len(texts), 1 << bits), np.int64)
    for start in range(0, len(letters), 2 * CHUNK_BYTES):
        offsets = start + np.flatnonzero(letters[start : start + 2 * CHUNK_BYTES])
        text_ids = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(offsets, chars.bounds))
        )
        hashes = np.zeros(len(offsets), np.uint32)
        for shifted, multiplier in zip(
            (letters, padded[2:], padded), CHAR_HASH_MULTIPLIERS
        ):
            hashes = ((hashes ^ hashes >> 15) + shifted.take(offsets)) * multiplier
            counts += count_features(text_ids, hashes, len(texts), bits)
    return sqrt_normalize(counts)


def _fit_classifiers(
    sample: DataFrame, class_maps: Sequence[Mapping[str, list[str]]], bits: int
) -> list[OneVsOneClassifier]:
    """Fit a one-vs-one classifier for each mapping of class labels to their training languages."""
    assignments = [
        (lang, classifier_id, pair_id, sign)
        for classifier_id, classes in enumerate(class_maps)
        for pair_id, pair in enumerate(itertools.combinations(classes.values(), 2))
        for sign, langs in zip((1, -1), pair)
        for lang in langs
    ]
    weights = [
        np.zeros((math.comb(len(classes), 2), 1 << bits), np.float32)
        for classes in class_maps
    ]

    def fit_pair(group: pa.Table) -> pa.Table:
        group = group.sort_by([("draw", "ascending"), ("sign", "ascending")])
        rows = sparse_rows(group["text"], partial(letter_ngrams, bits=bits))
        coefs = fit_svm(rows, group["sign"].to_numpy(), bits).astype(np.float32)
        return group.select(["contest", "duel"])[:1].append_column(
            "weights", pa.array([coefs])
        )

    if assignments:
        columns = dict(zip(("label", "contest", "duel", "sign"), zip(*assignments)))
        training_df = sample.join(
            sample.sparkSession.createDataFrame(pa.table(columns)), "label"
        )
        by_pair_df = training_df.repartition(sum(map(len, weights)), "contest", "duel")
        schema = "contest long, duel long, weights array<float>"
        fitted = (
            by_pair_df.groupBy("contest", "duel")
            .applyInArrow(fit_pair, schema)
            .toArrow()
        )
        for classifier_id, pair_id, pair_weights in zip(*fitted.columns):
            weights[classifier_id.as_py()][
                pair_id.as_py()
            ] = pair_weights.values.to_numpy()
    return [
        OneVsOneClassifier(list(classes), coefs)
        for classes, coefs in zip(class_maps, weights)
    ]


def _predict(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    features = letter_ngrams(texts, model.feature_bits)
    language = np.full(len(texts), UNDETERMINED, object)
    family = np.full(len(texts), None, object)
    score = np.zeros(len(texts))
    if model.within:
        has_letters = features.any(axis=1)
        family_pred, family_score = _vote(model.families, features)
        for family_idx, (name, classifier) in enumerate(model.within.items()):
            rows = np.flatnonzero(has_letters & (family_pred == family_idx))
            lang_pred, lang_score = _vote(classifier, features[rows])
            language[rows], family[rows] = (
                np.array(classifier.candidates, object)[lang_pred],
                name,
            )
            score[rows] = family_score[rows] * lang_score
    return struct_array(
        lang_pred=pa.array(language, pa.string()),
        score=score.round(6),
        family=pa.array(family, pa.string()),
    )


def _vote(
    classifier: OneVsOneClassifier, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's class index and confidence; a squared hinge margin estimates 2p - 1."""
    n_classes = len(classifier.candidates)
    first, second = np.triu_indices(n_classes, 1)
    margins = np.zeros((len(features), n_classes, n_classes))
    margins[:, first, second] = features @ classifier.weights.T
    margins = margins - margins.transpose(0, 2, 1)
    votes = (margins > 0).sum(axis=2)
    has_max_votes = votes == votes.max(axis=1, keepdims=True)
    predicted = np.where(has_max_votes, margins.sum(axis=2), -np.inf).argmax(axis=1)
    min_margin = (margins + np.eye(n_classes))[np.arange(len(features)), predicted].min(
        axis=1
    )
    return predicted, (1 + np.maximum(min_margin, -1)) / 2
