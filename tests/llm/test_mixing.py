"""Test the curriculum mix against iterative budget reallocation and numerical integration."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pricelens.llm import queries
from pricelens.llm.mixing import assign_schedules_round_robin, mix_sources, plan_mix
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, extra_columns_preserved, split_words

SCHEDULE_SCHEMA = "source string, weights array<double>"


def compute_expected_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)}
    targets, remaining_budget = {}, 1.5 * sum(source_sizes.values())
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, share in shares.items()
            if share > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_near_targets(plan_rows):
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
        assert row.taken in (0, row.size, 2 * row.size)
    source_sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(source_sizes).items():
        rows = rows_by_source[source]
        assert all(
            r.source_size == source_sizes[source] and r.target == pytest.approx(target)
            for r in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(r.size for r in rows) / 2 + 1e-6
        )


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    sources = ["hot"] * 12 + [None, "", "Z", "a", "\uffff", "\N{BREAD}", "b", "b"]
    rows = [
        (doc_id, "w " * rng.randrange(30), "en", rng.choice(sources))
        for doc_id in range(1500)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, [*rows, (-1, None, "en", "wordless")])


def test_mix_query_meets_targets_without_python_udfs(spark, data_dir, given):
    plan_df = queries.curriculum_mix(spark, data_dir)
    plan_rows = plan_df.collect()
    assert_near_targets(plan_rows)
    assert {r.doc_id: r.size for r in plan_rows} == {
        d.doc_id: len(split_words(d.text)) for d in given
    }
    positions = [row.position for row in plan_rows if row.taken]
    assert positions == sorted(positions) and len(plan_rows) == len(given)
    assert not re.search(
        "Python|Pandas|Arrow", plan_df._jdf.queryExecution().executedPlan().toString()
    )


def test_mix_plan_is_independent_of_partitioning(skewed, configured):
    schedules_df = assign_schedules_round_robin(skewed)
    plan_rows = plan_mix(skewed, schedules_df).orderBy("doc_id").collect()
    assert_near_targets(plan_rows)
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            plan_mix(skewed.repartition(5), schedules_df).orderBy("doc_id").collect()
            == plan_rows
        )


def test_cumulative_word_counts_follow_schedule(spark, skewed, many_tasks):
    weights = {"hot": [4.0, 0.0, 0.0, 9.0], "a": [0.0, 1.0], "b": [1.0]}
    schedules_df = make_df(spark, SCHEDULE_SCHEMA, list(weights.items()))
    plan_rows = plan_mix(skewed, schedules_df, budget=1.2).collect()
    samples = sorted(
        (pos, row.source, row.doc_id, row) for row in plan_rows for pos in row.positions
    )
    assert {source for _, source, _, _ in samples} == set(weights)

    grid = np.linspace(0, 1, 300_001)
    for source, knots in weights.items():
        rate = np.interp(grid, np.linspace(0, 1, len(knots)), knots)
        source_samples = [(pos, row) for pos, name, _, row in samples if name == source]
        expected_fractions = np.interp(
            [pos for pos, _ in source_samples], grid, np.cumsum(rate) / rate.sum()
        )
        sizes = np.array([row.size for _, row in source_samples])
        assert np.cumsum(sizes) - sizes / 2 == pytest.approx(
            expected_fractions * source_samples[0][1].target, abs=1
        )

    mixed_df = mix_sources(skewed, schedules_df, budget=1.2)
    assert [row.doc_id for row in mixed_df.collect()] == [
        doc_id for _, _, doc_id, _ in samples
    ]


@pytest.mark.parametrize("listed", [[[-1.0, 2.0]], [[1.0, None]], [[1.0], [2.0]]])
def test_rejects_invalid_schedules(spark, skewed, listed):
    with pytest.raises(PySparkException, match="one schedule of non-negative weights"):
        plan_mix(
            skewed,
            make_df(spark, SCHEDULE_SCHEMA, [("hot", weights) for weights in listed]),
        )


def test_handles_edge_cases_and_empty_input(odd, empty):
    schedules_df = assign_schedules_round_robin(odd)
    plan_df = plan_mix(odd.withColumn("size", F.lit("stale")), schedules_df)
    plan_rows = plan_df.collect()
    assert_near_targets(plan_rows)
    assert len(plan_rows) == odd.count() and extra_columns_preserved(plan_df)
    assert all(row.size == len(split_words(row.text)) for row in plan_rows)
    assert not any(row.positions for row in plan_rows if not row.size)

    mixed_df = mix_sources(odd, schedules_df)
    assert mixed_df.columns == odd.columns
    samples_df = plan_df.select("doc_id", F.explode("positions"))
    assert collect_sorted_rows(mixed_df, "doc_id") == collect_sorted_rows(
        samples_df, "doc_id"
    )
    assert plan_mix(empty, assign_schedules_round_robin(empty)).isEmpty()
