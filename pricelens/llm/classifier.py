"""Weakly supervised text quality classifier.

Heuristic labellers vote on every document. Expectation-maximisation (Dawid and Skene, 1979)
estimates each labeller's accuracy from their agreement and converts the votes into soft labels.
These train a linear model on hashed features, which also scores texts where all labellers abstain.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.columns import chunks, map_texts
from pricelens.llm.labellers import (
    ABSTAIN,
    BAD,
    GOOD,
    LABELLERS,
    cast_votes,
    extract_word_features,
)
from pricelens.llm.linear import (
    FEATURE_BITS,
    bounded_sample,
    count_features,
    fit_logistic,
    logistic,
    sqrt_normalize,
    sparse_rows,
)
from pricelens.llm.tokens import mix64

SAMPLE_SIZE = 5000
THRESHOLD = 0.5
MAX_ITERATIONS = 200

# Vote pseudocounts (bad, abstain, good) for the bad and good classes. They initialise EM, break
# the symmetry between the classes, and smooth away zero probabilities.
PRIOR_VOTES = np.array([[1.2, 0.5, 0.3], [0.05, 0.35, 1.6]])


class LabelModel(NamedTuple):
    """Prior of the good class, and vote probabilities per labeller and class (bad, good)."""

    good_share: float
    vote_odds: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        log_ratios = np.log(self.vote_odds[:, 1] / self.vote_odds[:, 0])
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return logistic(
            prior_log_odds + log_ratios[np.arange(votes.shape[1]), votes].sum(axis=1)
        )

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint = self.vote_odds * np.array([[1 - self.good_share], [self.good_share]])
        return (joint[:, 0, BAD] + joint[:, 1, GOOD]) / (
            1 - joint[:, :, ABSTAIN].sum(axis=1)
        )


class QualityModel(NamedTuple):
    labels: LabelModel
    weights: np.ndarray
    feature_bits: int


def train_quality_model(
    docs_df: DataFrame, sample_size: int = SAMPLE_SIZE, feature_bits: int = FEATURE_BITS
) -> QualityModel:
    """Fit the label model on all documents and the linear model on at most ``sample_size``.

    Eight labellers yield at most 3 ** 8 vote patterns, so only that many counts are collected to
    the driver. Null texts and texts without words do not contribute. Rows are not deduplicated.
    If there are no usable rows, the model scores every text that contains a word as 0.5.
    """
    votes_df = docs_df.select(map_texts(_vote_arrays, "array<tinyint>").alias("votes"))
    vote_counts = sorted(votes_df.groupBy("votes").count().collect())
    vote_counts = [
        (votes, count) for votes, count in vote_counts if set(votes) != {ABSTAIN}
    ]
    label_model = fit_label_model(
        np.array([votes for votes, _ in vote_counts], np.int8).reshape(
            -1, len(LABELLERS)
        ),
        np.array([count for _, count in vote_counts], np.float64),
    )

    def fit_weights(sample: pa.Table) -> pa.Table:
        texts = sample.sort_by("draw")["text"]
        votes = [cast_votes(chunk) for batch in texts.chunks for chunk in chunks(batch)]
        features = sparse_rows(texts, partial(word_features, bits=feature_bits))
        weights = fit_logistic(
            features, label_model.posterior(np.concatenate(votes)), feature_bits
        )
        return pa.table({"weights": [weights]})

    sample_df = bounded_sample(
        docs_df.select("doc_id", "text", F.lit("").alias("label")), sample_size
    )
    weight_rows = (
        sample_df.groupBy("label")
        .applyInArrow(fit_weights, "weights array<double>")
        .collect()
    )
    weights = (
        np.array(weight_rows[0].weights) if weight_rows else np.zeros(1 << feature_bits)
    )
    return QualityModel(label_model, weights, feature_bits)


def score_quality(
    docs_df: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``quality_score`` (0 to 1) and a ``kept`` flag for scores at or above the threshold.

    Each row is scored independently on its full text, without a shuffle, so null or duplicate ids
    have no effect. Texts without words, including null and empty texts, score 0. Empty input
    returns an empty result.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        features = word_features(texts, model.feature_bits)
        return pa.array(
            (logistic(features @ model.weights) * features.any(axis=1)).round(6)
        )

    score = map_texts(score_batch, "double")
    return docs_df.withColumns({"quality_score": score, "kept": score >= threshold})


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model by expectation-maximisation on distinct vote patterns and counts."""
    one_hot = np.eye(3)[votes]
    vote_counts = np.tile(PRIOR_VOTES, (votes.shape[1], 1, 1))
    model = LabelModel(0.5, vote_counts / vote_counts.sum(axis=2, keepdims=True))
    for _ in range(MAX_ITERATIONS):
        good_counts = counts * model.posterior(votes)
        vote_counts = PRIOR_VOTES + np.einsum(
            "cr,rlv->lcv", np.stack([counts - good_counts, good_counts]), one_hot
        )
        good_prior = (good_counts.sum() + 1) / (counts.sum() + 2)
        prev_model = model
        model = LabelModel(
            good_prior, vote_counts / vote_counts.sum(axis=2, keepdims=True)
        )
        if np.allclose(model.vote_odds, prev_model.vote_odds, rtol=1e-7, atol=0):
            break
    return model


def word_features(texts: pa.Array, bits: int) -> np.ndarray:
    """Return unit vectors of hashed word and word shape (character class, repetition) features."""
    features = extract_word_features(texts)
    shapes = np.minimum(features.non_letters, 3)
    for feature in (
        features.kinds,
        features.last_kind,
        features.in_trigram,
        features.in_passage,
    ):
        shapes = shapes << 8 | feature
    hashes = np.concatenate([features.words.hashes, mix64(shapes)])
    return sqrt_normalize(
        count_features(np.tile(features.words.owners, 2), hashes, len(texts), bits)
    )


def _vote_arrays(texts: pa.Array) -> pa.Array:
    return pa.array(list(cast_votes(texts)), pa.list_(pa.int8()))
