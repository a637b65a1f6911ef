"""Test benchmark matching against a full edit-distance table, using synthetic benchmark items."""

import random

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from pricelens.llm import queries
from pricelens.llm.decontamination import (
    MatchConfig,
    find_best_match_end,
    drop_contaminated,
    find_leaks,
    flag_contamination,
)
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_documents, extra_columns_preserved, generate_text

ITEM_SCHEMA = "item_id long, text string, offset string"


def edit_distances_by_end_position(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (word != pattern_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


@settings(deadline=None, database=None, derandomize=True)
@for_all(
    st.lists(st.integers(0, 3), min_size=1, max_size=90), st.lists(st.integers(0, 4))
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    distances = edit_distances_by_end_position(pattern, text)
    assert find_best_match_end(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


@pytest.mark.parametrize(
    "rules", [MatchConfig(), MatchConfig(35, min_words=1, block_chars=400)]
)
def test_finds_all_matches_within_max_edit_distance(spark, rules):
    rng = random.Random(1)
    items = [
        rng.choices("abcdef", k=size)
        for size in (1, 3, 4, 5, 9, 10, 16, 31, 70, 140, 140)
    ]
    texts = []
    for _ in range(150):
        words = list(rng.choice(items))
        for _ in range(rng.randint(0, len(words) // 2)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                "abcdefx", k=rng.randint(0, 1)
            )
        prefix, suffix = (
            rng.choices("abcdef", k=rng.randrange(limit)) for limit in (20, 3)
        )
        texts.append(prefix + words + suffix)

    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            distances = edit_distances_by_end_position(item, text)
            if (
                len(item) >= rules.min_words
                and min(distances) <= len(item) * rules.edits_percent // 100
            ):
                expected.append(
                    (
                        doc_id,
                        item_id,
                        min(distances),
                        2 * distances.index(min(distances)) - 1,
                    )
                )
    benchmark_df = make_df(spark, ITEM_SCHEMA, list(enumerate(map(" ".join, items))))
    leaks_df = find_leaks(
        make_documents(spark, map(" ".join, texts)), benchmark_df, rules
    )
    assert collect_sorted_rows(leaks_df.drop("start")) == expected
    assert sum(edits > 0 for _, _, edits, _ in expected) > 50


def test_locates_reworded_item_in_source_text(spark):
    items = [
        "Which of the three rivers flows north through the salt plain?",
        "三条河流中哪一条向北流过盐原",
    ]
    passages = [
        "WHICH of these three rivers\nflows north, through the plain",
        "三条河流中哪条向北流过盐原",
    ]
    texts = [f"\N{BREAD} İ {passages[0]}? So.", f"问题是{passages[1]}呢", items[0][:25]]
    leaks_df = find_leaks(
        make_documents(spark, texts),
        make_df(spark, ITEM_SCHEMA, list(enumerate(items))),
    )
    matches = [
        (item_id, edits, texts[doc_id][start:end])
        for doc_id, item_id, edits, start, end in collect_sorted_rows(leaks_df)
    ]
    assert matches == [(0, 2, passages[0]), (1, 1, passages[1])]


def test_contamination_query_flags_all_exact_matches_and_few_others(
    spark, data_dir, given
):
    items = [
        row.text for row in queries.read_table(spark, data_dir, "benchmark").collect()
    ]
    exact_match_ids = {
        doc.doc_id for doc in given if any(item in doc.text for item in items)
    }
    report = queries.benchmark_contamination(spark, data_dir).collect()
    flagged_ids = {row.doc_id for row in report if row.contaminated}
    assert len(report) == len(given)
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(exact_match_ids)
    )


def test_handles_edge_cases_and_empty_input(spark, odd, empty):
    last_line = generate_text("very long", 150_000).rpartition("\n")[2]
    items = [
        (None, generate_text("no id")),
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, generate_text("repeated id")),
    ]
    benchmark_df = make_df(spark, ITEM_SCHEMA, [*items, (5, last_line), (5, last_line)])
    flags_df = flag_contamination(odd, benchmark_df)
    assert flags_df.count() == odd.count()
    contaminated_df = (
        flags_df.filter("contaminated")
        .select("doc_id", "item_id", "n_items")
        .distinct()
    )
    assert collect_sorted_rows(contaminated_df) == [
        (None, None, 1),
        (-6, 5, 1),
        (5, 4, 1),
    ]

    clean_df = drop_contaminated(odd, benchmark_df)
    assert collect_sorted_rows(clean_df, "doc_id") == [
        (None,),
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
        (5,),
        (7,),
    ]
    assert clean_df.columns == odd.columns and extra_columns_preserved(clean_df)
    assert find_leaks(empty, benchmark_df).isEmpty()
    assert find_leaks(odd, benchmark_df.limit(0)).isEmpty()
