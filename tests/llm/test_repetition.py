"""Test repetition metrics against a pure Python reference. The low-quality texts are synthetic."""

import random
from collections import Counter

from pyspark.sql import functions as F

from pricelens.llm import queries
from pricelens.llm.repetition import QualityRules, assess_quality, filter_by_quality
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    make_documents,
    extra_columns_preserved,
    generate_text,
    split_words,
)


def compute_expected_counts(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    word_chars = sum(map(len, words))

    def find_repeated_positions(n):
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        ngram_counts = Counter(ngrams)
        return {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(n)
        }

    first_occurrence = {line: i for i, line in reversed(list(enumerate(lines)))}
    duplicate_lines = [
        split_words(line) for i, line in enumerate(lines) if first_occurrence[line] < i
    ]
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": sum(map(bool, duplicate_lines)),
        "n_repeat_words": len(find_repeated_positions(3)),
        "base_failed": len(words) < 50
        or 2 * len(find_repeated_positions(3)) > len(words),
        "line_coverage": sum(len(word) for line in duplicate_lines for word in line)
        / max(word_chars, 1),
        **{
            f"ngram_coverage_{n}": sum(
                len(words[i]) for i in find_repeated_positions(n)
            )
            / max(word_chars, 1)
            for n in (4, 10)
        },
    }


def assert_counts_match(row, text):
    expected = compute_expected_counts(text)
    assert {name: row[name] for name in expected} == expected
    assert row.kept == (not row.broken_rules)
    assert not (row.kept and row.base_failed)


def test_metrics_match_reference_on_random_texts(spark):
    rng = random.Random(1)
    parts = ["a ", "a ", "b ", "A ", "é\n", "\r\n", "\N{BREAD} ", *"\n#\x0b\xa0\x00"]
    texts = [
        "".join(rng.choices(parts, k=n // 4)) * rng.randint(1, 3) for n in range(600)
    ]
    for row in assess_quality(make_documents(spark, texts)).collect():
        assert_counts_match(row, row.text)


def test_repetition_query_matches_reference_for_all_documents(spark, data_dir, given):
    report = queries.repetition_report(spark, data_dir).orderBy("doc_id").collect()
    for row, doc in zip(report, given, strict=True):
        assert_counts_match(row, doc.text)
        if doc.quality is not None and not row.base_failed:
            assert row.kept == bool(doc.quality)


def test_each_additional_rule_rejects_text_that_passes_base_rules(spark):
    clean_text = generate_text(1, 100)
    repeated_passage = " ".join(generate_text(2, 30).split())
    violations_by_text = {
        clean_text: "",
        f"{repeated_passage} {clean_text} {repeated_passage}": "ngram_coverage_20",
        clean_text.replace("\n", f"\n{'x' * 60}\n"): "line_coverage",
        clean_text.replace(" ", "| "): "symbols",
    }
    assessed_df = assess_quality(make_documents(spark, violations_by_text))
    assert (
        dict(
            assessed_df.filter("NOT base_failed")
            .select("text", "broken_rules")
            .collect()
        )
        == violations_by_text
    )
    relaxed_rules = QualityRules(
        max_line_coverage=1, max_ngram_coverage={2: 1}, max_symbols_per_word=1
    )
    assert (
        filter_by_quality(
            make_documents(spark, violations_by_text), relaxed_rules
        ).count()
        == 4
    )


def test_base_rule_thresholds_are_inclusive(spark):
    half_repeated = f"{generate_text(1, 50)} {'la ' * 50}"
    assessed_df = assess_quality(
        make_documents(
            spark,
            [
                generate_text(1, 49),
                generate_text(1, 50),
                half_repeated,
                f"{half_repeated} la",
            ],
        )
    )
    assert [
        failed
        for _, failed in collect_sorted_rows(assessed_df, "doc_id", "base_failed")
    ] == [1, 0, 0, 1]


def test_polynomial_hash_collisions_are_not_counted_as_duplicates(spark):
    thue_morse_word = "".join("ab"[n.bit_count() % 2] for n in range(4096))
    complement = thue_morse_word.translate(str.maketrans("ab", "ba"))
    assert (
        assess_quality(make_documents(spark, [f"{thue_morse_word}\n{complement}"]))
        .first()
        .n_dup_lines
        == 0
    )


def test_handles_edge_cases_and_empty_input(odd, empty):
    assessed_df = assess_quality(odd.withColumn("kept", F.lit("stale")))
    for row in assessed_df.collect():
        assert_counts_match(row, row.text)
    assert extra_columns_preserved(assessed_df)
    assert filter_by_quality(odd).columns == odd.columns
    assert collect_sorted_rows(filter_by_quality(odd), "doc_id") == [
        (None,),
        (None,),
        (-6,),
        (5,),
        (5,),
        (5,),
    ]
    assert assess_quality(empty).isEmpty()


def test_rules_run_in_one_udf_pass_without_shuffle(spark, data_dir):
    docs_df = queries.read_table(spark, data_dir, "documents")
    for result_df in (assess_quality(docs_df), filter_by_quality(docs_df)):
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
