"""Feature hashing, stratified sampling, and training for linear SVMs and logistic regression."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.columns import chunks, sanitized_text
from pricelens.operators.joins import as_lookup

FEATURE_BITS = 13

SparseRow = tuple[np.ndarray, np.ndarray]


def bounded_sample(docs: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows (``label``, ``draw``, ``text``) per non-null label.

    Keeps the rows with the lowest ``draw``, a hash of id and text, so the sample is deterministic.
    Label counts are used to prefilter, so only slightly over ``limit`` rows per label are shuffled.
    """
    counts_df = as_lookup(docs.groupBy("label").count())
    uniform_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / 2.0**53
    hashed_df = docs.select(
        "label", uniform_hash.alias("draw"), sanitized_text().alias("text")
    )
    candidates_df = hashed_df.join(counts_df, "label").filter(
        F.col("draw") * F.col("count") < 1.1 * limit + 50
    )
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy("draw", "text")
    )
    ranked_df = candidates_df.withColumn("number", row_number)
    return ranked_df.filter(F.col("number") <= limit).select("label", "draw", "text")


def count_features(
    text_ids: np.ndarray, hashes: np.ndarray, n_texts: int, bits: int
) -> np.ndarray:
    """Return feature counts per text, bucketing unsigned hashes by their top ``bits`` bits."""
    buckets = (hashes >> (8 * hashes.itemsize - bits)).astype(np.int64)
    return np.bincount(buckets | text_ids << bits, minlength=n_texts << bits).reshape(
        n_texts, -1
    )


def sqrt_normalize(counts: np.ndarray) -> np.ndarray:
    """Return square roots of L1-normalised rows, as unit vectors that dampen frequent features."""
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def sparse_rows(
    texts: pa.ChunkedArray, feature_fn: Callable[[pa.Array], np.ndarray]
) -> list[SparseRow]:
    """Return the indices and values of each text's non-zero features."""
    rows = (
        row
        for batch in texts.chunks
        for chunk in chunks(batch)
        for row in feature_fn(chunk)
    )
    return [(np.int32(np.flatnonzero(row)), np.float32(row[row != 0])) for row in rows]


def fit_svm(
    rows: Sequence[SparseRow],
    labels: np.ndarray,
    bits: int,
    cost: float = 1.0,
    epochs: int = 10,
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(1 << bits)
    duals = np.zeros(len(rows))
    diag = 0.5 / cost
    for i in _shuffled_epochs(len(rows), epochs):
        indices, values = rows[i]
        gradient = labels[i] * (weights[indices] @ values) - 1 + diag * duals[i]
        delta = max(-duals[i], -gradient / (values @ values + diag))
        if delta:
            duals[i] += delta
            weights[indices] += delta * labels[i] * values
    return weights


def fit_logistic(
    rows: Sequence[SparseRow],
    targets: np.ndarray,
    bits: int,
    base_lr: float = 2.0,
    epochs: int = 8,
) -> np.ndarray:
    """Fit logistic regression on soft labels by stochastic gradient descent."""
    weights = np.zeros(1 << bits)
    order = _shuffled_epochs(len(rows), epochs)
    for i, lr in zip(order, np.linspace(base_lr, 0, len(order), endpoint=False)):
        indices, values = rows[i]
        weights[indices] += (
            lr * (targets[i] - logistic(weights[indices] @ values)) * values
        )
    return weights


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _shuffled_epochs(n_rows: int, epochs: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return np.concatenate([rng.permutation(n_rows) for _ in range(epochs)])
