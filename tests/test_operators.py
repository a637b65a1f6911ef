"""Tests for the generic operators against plain Python, using skewed data with nulls and ties."""

import math
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from pricelens.operators import checks
from pricelens.operators.frames import fingerprint
from pricelens.operators.joins import fan_out_join, get_changed_rows
from pricelens.operators.latest import keep_latest, latest_snapshot
from pricelens.operators.panel import estimate_gaps
from pricelens.operators.quantiles import approximate_quantiles, exact_quantiles
from pricelens.operators.ranking import rank_values, running_totals
from tests.builders import make_df, month
from tests.compare import collect_sorted_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def skewed_amounts():
    rng = random.Random(1)
    spreads = [3, 10**3, 10**9, 10**14]
    return [
        (
            rng.choice(["hot"] * 20 + [None, "", *"abcdefgh"]),
            Decimal(f"{10**9 + rng.randint(-spread, spread)}e-9"),
        )
        for spread in rng.choices(spreads, k=3000)
    ] + [
        ("single", Decimal("123456789.123456789")),
        ("pair", Decimal(1)),
        ("pair", Decimal(2)),
    ]


def sorted_groups(rows):
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def test_exact_quantiles_match_sorted_groups(spark, skewed_amounts):
    fractions = {"low": Fraction(1, 10), "median": Fraction(1, 2), "top": Fraction(1)}
    histogram_df = (
        make_df(spark, "k string, v decimal(38,9)", skewed_amounts)
        .groupBy("k", "v")
        .count()
    )
    actual = {
        k: rest
        for k, *rest in exact_quantiles(histogram_df, ["k"], "v", fractions).collect()
    }
    assert actual == {
        key: [
            len(values),
            *(values[math.ceil(q * len(values)) - 1] for q in fractions.values()),
        ]
        for key, values in sorted_groups(skewed_amounts).items()
    }


def test_approximate_quantiles_return_input_values_within_error_bound(
    spark, skewed_amounts
):
    df = make_df(spark, "k string, v decimal(38,9)", skewed_amounts)
    medians_df = approximate_quantiles(df, ["k"], "v", {"median": 0.5}, 200)
    actual = dict(medians_df.drop("count").collect())
    for key, values in sorted_groups(skewed_amounts).items():
        median_rank = math.ceil(len(values) / 2)
        tolerance = math.ceil(len(values) / 200)
        assert (
            actual[key]
            in values[max(0, median_rank - 1 - tolerance) : median_rank + tolerance]
        )


@pytest.mark.parametrize("dense", [False, True])
def test_ranks_are_correct_across_range_partitions(spark, configured, dense):
    rng = random.Random(2)
    rows = [
        (rng.choice(["a", None]), rng.choice([None, 7, rng.randrange(90)]))
        for _ in range(900)
    ]
    counted_rows = set(rows) if dense else rows

    def compute_rank(group, value):
        smaller = (
            v is not None and (value is None or v < value)
            for g, v in counted_rows
            if g == group
        )
        return 1 + sum(smaller)

    with configured(NO_COALESCE_CONF):
        ranked_df = rank_values(
            make_df(spark, "g string, v int", rows), "v", ["g"], dense
        )
    assert {(g, v): r for g, v, r in ranked_df.collect()} == {
        row: compute_rank(*row) for row in set(rows)
    }


def test_running_totals_split_hot_key_across_partitions(spark, configured):
    df = spark.range(900).selectExpr(
        "id", "if(id < 800, NULL, 'rare') AS g", "id % 7 AS n"
    )
    with configured(NO_COALESCE_CONF):
        totals_df = running_totals(df, ["id"], ["g"], before="n")
        actual = collect_sorted_rows(
            totals_df.withColumn("task", F.spark_partition_id()), "id", "before", "task"
        )
    assert [prior_total for _, prior_total, _ in actual] == [
        sum(i % 7 for i in range(800 if n >= 800 else 0, n)) for n in range(900)
    ]
    assert len({partition_id for _, _, partition_id in actual[:800]}) > 2


def test_keep_latest_treats_null_keys_as_equal(spark):
    rows = [(None, 1, "b"), (None, 2, "a"), (None, 2, "a"), (1, 1, "a"), (1, 1, "b")]
    latest_df = keep_latest(
        make_df(spark, "k int, t int, f string", rows), ["k"], ["t", "f"]
    )
    assert collect_sorted_rows(latest_df) == [(None, 2, "a"), (1, 1, "b")]


def test_latest_snapshot_matches_feed_names_exactly_and_is_idempotent(spark):
    expected_files = [
        "a_.json",
        "a_20250102T000000Z.json",
        "A_20250101T000000Z.json",
        "plain",
    ] * 2
    rows = [(name,) for name in [*expected_files, "a_20250101T000000Z.json"]]
    snapshot_df = latest_snapshot(make_df(spark, "source_file string", rows))
    assert (
        collect_sorted_rows(snapshot_df)
        == collect_sorted_rows(latest_snapshot(snapshot_df))
        == [(name,) for name in sorted(expected_files)]
    )


def test_changed_rows_use_null_safe_key_and_value_comparison(spark):
    existing_df = make_df(
        spark, "k int, v string", [(None, "a"), (0, None), (1, "a"), (2, "a"), (4, "a")]
    )
    incoming_df = make_df(
        spark,
        "k int, v string",
        [(None, "b"), (0, None), (1, "a"), (2, None), (3, None)],
    )
    upserts = [
        (None, "b", ("a",), False),
        (2, None, ("a",), False),
        (3, None, None, False),
    ]
    assert (
        collect_sorted_rows(get_changed_rows(existing_df, incoming_df, ["k"]))
        == upserts
    )
    with_deletes_df = get_changed_rows(existing_df, incoming_df, ["k"], complete=True)
    assert collect_sorted_rows(with_deletes_df) == [*upserts, (4, None, ("a",), True)]


def test_fingerprint_depends_on_content_but_not_row_order(spark):
    def hash_rows(*rows):
        return fingerprint(make_df(spark, "a string, b string", list(rows)))

    assert hash_rows(("x", None), ("y", "z")) == hash_rows(("y", "z"), ("x", None))
    assert (
        len(
            {
                hash_rows(),
                hash_rows(("x", None)),
                hash_rows((None, "x")),
                hash_rows(("x", None), ("x", None)),
            }
        )
        == 4
    )


def test_join_is_salted_when_lookup_is_too_large_to_broadcast(spark, no_broadcasts):
    facts_df = spark.range(400).selectExpr("id", "if(id < 390, 'hot', 'rare') AS k")
    lookup_df = make_df(
        spark, "k string, n int", [("hot", 1), ("hot", 2), ("unused", 3)]
    )
    salted_df = fan_out_join(facts_df, lookup_df, "k", ["id"])
    partition_sizes = salted_df.groupBy(F.spark_partition_id()).count().collect()
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "k")
    )
    assert max(count for _, count in partition_sizes) < 780 / 2


def test_additive_panel_gaps_are_imputed_across_arrow_batches(spark, configured):
    rng = random.Random(3)
    true_values = {
        (m, t): m / 7 + math.sin(t)
        for m in range(60)
        for t in range(m // 4, m // 4 + 6)
    }
    held_out = {(m, m // 4 + rng.randint(1, 4)) for m in range(60)}
    rows = [
        (1, m, month(t), v)
        for (m, t), v in true_values.items()
        if (m, t) not in held_out
    ]
    df = make_df(spark, "code bigint, area bigint, month_date date, value double", rows)
    with configured(
        NO_COALESCE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        estimates = estimate_gaps(df, "code", "area").collect()
    actual = {(row.area, row.month_date): row.estimate for row in estimates}
    assert actual == pytest.approx(
        {(m, month(t)): true_values[m, t] for m, t in held_out}
    )


class TestChecks:
    @pytest.fixture
    def tables(self, spark):
        rows = [
            (1, 1, 5),
            (1, 1, -1),
            (None, 2, None),
            (None, 2, 0),
            (9, 3, 1),
            (9, 4, -2),
        ]
        return {
            "child": make_df(spark, "a int, b int, v int", rows),
            "parent": make_df(spark, "id int", [(1,), (1,), (None,), (None,)]),
            "empty": make_df(spark, "a int", []),
        }

    def test_each_check_lists_its_violations(self, tables):
        child_df = tables["child"]
        missing_df = checks.check_not_null(child_df, "a", "v")
        assert collect_sorted_rows(missing_df, "missing_column") == [
            ("a",),
            ("a",),
            ("v",),
        ]
        assert collect_sorted_rows(checks.check_unique(child_df, "a")) == [
            (1, 2),
            (9, 2),
        ]
        assert collect_sorted_rows(checks.check_grain(child_df, ["a", "b"])) == [
            (None, 2, 2),
            (1, 1, 2),
        ]
        assert collect_sorted_rows(checks.check_range(child_df, "v", 0), "v") == [
            (-2,),
            (-1,),
        ]
        orphans_df = checks.check_relationship(child_df, "a", tables["parent"], "id")
        assert collect_sorted_rows(orphans_df, "b") == [(3,), (4,)]

    def test_quality_report_counts_violations_per_check(self, tables):
        foreign_key = checks.ForeignKey("a", "parent", "id")
        suite = [
            checks.TableChecks("child", ("a", "b"), ("a", "b"), {"v": 0}, foreign_key),
            checks.TableChecks("parent", ("id",)),
            checks.TableChecks("empty", ("a",), foreign_key=foreign_key),
        ]
        assert collect_sorted_rows(checks.quality_report(tables.get, suite)) == [
            ("child", "grain", "a,b", 2, False, 6),
            ("child", "minimum", "v", 2, False, 6),
            ("child", "not_null", "a", 2, False, 6),
            ("child", "not_null", "b", 0, True, 6),
            ("child", "relationship", "a", 2, False, 6),
            ("empty", "relationship", "a", 0, True, 0),
            ("empty", "unique", "a", 0, True, 0),
            ("parent", "unique", "id", 1, False, 4),
        ]
