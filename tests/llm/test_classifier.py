"""Test the label model on simulated votes and the quality scorer against unseen labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.llm import queries
from pricelens.llm.classifier import fit_label_model, score_quality, train_quality_model
from pricelens.llm.labellers import ABSTAIN, BAD, GOOD
from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_documents, extra_columns_preserved, generate_text


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    is_good = rng.random((40_000, 1)) < 0.7
    votes = np.where(is_good == (rng.random((40_000, 5)) < accuracies), GOOD, BAD)
    votes[rng.random(votes.shape) < 0.25] = ABSTAIN

    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    majority_vote_accuracy = ((votes.mean(axis=1) >= ABSTAIN) == is_good[:, 0]).mean()
    assert (
        (model.posterior(votes) > 0.5) == is_good[:, 0]
    ).mean() > majority_vote_accuracy + 0.03


def test_quality_scores_query_matches_unseen_labels(spark, data_dir, given):
    scores = queries.quality_scores(spark, data_dir).orderBy("doc_id").collect()
    assert all(0 <= row.quality_score <= 1 for row in scores)
    assert [row.doc_id for row in scores] == [doc.doc_id for doc in given]
    for label in (0, 1):
        predictions = [
            row.kept for row, doc in zip(scores, given) if doc.quality == label
        ]
        assert np.mean(np.array(predictions) == label) > 0.95


def test_scorer_generalises_to_unseen_texts(spark):
    def make_corpus(seeds):
        # Every fifth text is deliberately corrupted, in one of three ways.
        corruptions = [
            lambda text: text.replace(" ", "$$ "),
            lambda text: text.upper().replace(" ", "!! "),
            lambda text: text[:40] * 20,
        ]
        return make_documents(
            spark,
            [
                generate_text(n) if n % 5 else corruptions[n % 3](generate_text(n))
                for n in seeds
            ],
        )

    scored_df = score_quality(
        make_corpus(range(1000, 1100)),
        train_quality_model(make_corpus(range(400)), 200),
    )
    assert collect_sorted_rows(scored_df.filter("NOT kept"), "doc_id") == [
        (n,) for n in range(0, 100, 5)
    ]


def test_keeps_all_documents_in_clean_corpus(spark):
    docs_df = make_documents(spark, [generate_text(n, 20 + n) for n in range(100)])
    assert (
        score_quality(docs_df, train_quality_model(docs_df)).filter("kept").count()
        == 100
    )


def test_handles_edge_cases_and_empty_input(odd, empty):
    scored_df = score_quality(
        odd.withColumn("kept", F.lit("stale")), train_quality_model(odd)
    )
    assert collect_sorted_rows(
        scored_df.filter("quality_score = 0 AND NOT kept"), "doc_id"
    ) == [(1,), (2,), (3,)]
    assert (
        scored_df.filter("kept AND (doc_id IS NULL OR doc_id IN (5, -6))").count() == 6
    )
    assert extra_columns_preserved(scored_df)

    untrained_model = train_quality_model(empty)
    assert score_quality(empty, untrained_model).isEmpty()
    assert {
        row.quality_score for row in score_quality(odd, untrained_model).collect()
    } == {0, 0.5}
