"""Test language identification accuracy on held-out data. The similar languages are synthetic."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.llm import queries
from pricelens.llm.language import identify_language, train_language_model
from pricelens.llm.linear import bounded_sample, fit_svm
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    make_documents,
    extra_columns_preserved,
    generate_text,
)

# Languages in the same family share 90% of their syllables.
SYLLABLES_BY_LANGUAGE = {
    "da": [*SYLLABLES[:27], "øj", "æg", "ej"],
    "nb": [*SYLLABLES[:27], "øy", "kj", "ei"],
    "sv": [*SYLLABLES[:27], "ö", "äg", "ck"],
    "es": [*SYLLABLES[30:57], "ñ", "ll", "ón"],
    "pt": [*SYLLABLES[30:57], "nh", "lh", "ão"],
    "zz": list("日月火水木金土"),
}


def written(spark, seeds, num_words):
    rows = [
        (seed, generate_text(f"{lang}{seed}", num_words, syllables), lang)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for seed in seeds
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(written(spark, range(60), 60))


def test_distinguishes_languages_in_same_family(spark, model):
    assert {
        family: len(classifier.weights) for family, classifier in model.within.items()
    } == {
        "germanic": 3,
        "romance": 1,
        "other": 0,
    }
    predictions = identify_language(
        written(spark, range(100, 150), 25), model
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in predictions]) > 0.97
    assert all(row.lang in model.within[row.family].candidates for row in predictions)
    assert all(0 < row.score <= 1 for row in predictions)


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 30_000, SYLLABLES_BY_LANGUAGE['es'])} {generate_text(2, 120_000, SYLLABLES_BY_LANGUAGE['sv'])}"
    assert (
        identify_language(make_documents(spark, [text]), model).first().lang_pred
        == "sv"
    )


def test_language_query_is_accurate_on_held_out_documents(spark, data_dir, given):
    predictions = (
        queries.language_predictions(spark, data_dir).orderBy("doc_id").collect()
    )
    folds = [zlib.crc32(str(doc.doc_id).encode()) % 5 for doc in given]
    assert [row.held_out for row in predictions] == [fold == 0 for fold in folds]
    is_correct = [
        row.lang_pred == doc.lang
        for row, doc in zip(predictions, given)
        if row.held_out
    ]
    assert np.mean(is_correct) > 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    label_expr = F.expr("if(crc32(string(doc_id)) % 5 = 0, 'leak', lang)")
    docs_df = written(spark, range(20), 30).withColumn("lang", label_expr)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions_df = queries.language_predictions(spark, str(tmp_path))
    assert {row.lang_pred for row in predictions_df.collect()} == set(
        SYLLABLES_BY_LANGUAGE
    )


def test_svm_solver_minimises_squared_hinge_loss():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(80, 4)) / 2
    labels = np.sign(features @ [1, -2, 0, 1] + rng.normal(size=80))
    weights = fit_svm(
        [(np.arange(4), vector) for vector in features], labels, bits=2, epochs=200
    )
    slack = np.maximum(1 - labels * (features @ weights), 0)
    assert weights == pytest.approx(2 * (labels * slack) @ features, abs=1e-6)


def test_bounded_sample_caps_rows_per_label_and_keeps_rare_labels(spark):
    label_expr = "CASE WHEN id < 3 THEN 'rare' WHEN id > 9 THEN 'hot' END AS label"
    docs_df = spark.range(5000).selectExpr(
        "id AS doc_id", "string(id) AS text", label_expr
    )
    sample_df = bounded_sample(docs_df, 20)
    assert collect_sorted_rows(sample_df.groupBy("label").count()) == [
        ("hot", 20),
        ("rare", 3),
    ]
    assert collect_sorted_rows(
        bounded_sample(docs_df.repartition(3), 20)
    ) == collect_sorted_rows(sample_df)


def test_handles_edge_cases_and_empty_input(spark, odd, empty, model):
    predictions_df = identify_language(
        odd.withColumn("score", F.lit("stale")), train_language_model(odd)
    )
    assert collect_sorted_rows(
        predictions_df.filter("lang_pred = 'und'"), "doc_id", "score"
    ) == [(1, 0), (2, 0), (3, 0)]
    assert predictions_df.filter(
        "lang_pred IN ('de', 'en')"
    ).count() == 8 and extra_columns_preserved(predictions_df)
    no_letters_df = make_documents(spark, ["12 + 3 \N{BREAD}"])
    assert identify_language(no_letters_df, model).first().lang_pred == "und"
    assert identify_language(empty, model).isEmpty()

    single_doc_df = make_documents(spark, ["word"])
    assert collect_sorted_rows(
        identify_language(single_doc_df, train_language_model(empty)), "lang_pred"
    ) == [("und",)]
    assert collect_sorted_rows(
        identify_language(single_doc_df, train_language_model(single_doc_df)),
        "lang_pred",
    ) == [("en",)]
