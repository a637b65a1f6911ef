"""Tests for job behavior on large inputs, simulated with small datasets and lowered thresholds."""

from decimal import Decimal
from unittest.mock import patch

import pytest

from pricelens import tables
from pricelens.operators import checks
from pricelens.plans import marts, staging
from pricelens.plans.prices import build_series_price_history
from pricelens.sources.archive import restore_files
from pricelens.streaming.live_tables import LiveNutritionPerDollar
from tests import builders
from tests.builders import make_df, month
from tests.compare import collect_sorted_rows

PER_DOLLAR = tables.FCT_NUTRITION_PER_DOLLAR
INPUT_TABLES = (tables.FCT_FMAP_PRICES, tables.CATEGORY_CROSSWALK, tables.DIM_NUTRITION)


def make_price_row(code, region, month_offset, value):
    month_date = month(month_offset, 2016)
    return (
        code,
        f"category {code}",
        region,
        "region",
        month_date.year,
        month_date.month,
        month_date,
        Decimal(value),
    )


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr("pricelens.operators.sizing.ROWS_PER_TASK", 2)


@pytest.fixture
def ranking_inputs(spark):
    values = {1: "0.5", 2: "0.5", 3: "0", 4: "-2"}
    prices = [
        make_price_row(c, r, n, v)
        for c, v in values.items()
        for r in (0, None)
        for n in (0, 1)
    ]
    crosswalk = [("", 1, "cheese"), ("", 2, "cheese"), ("", 3, "fish")]
    profile = [
        ("cheese", "203", "Protein", "G", 1, 24),
        ("cheese", "301", "Calcium", None, 1, 7),
        ("fish", "203", "Protein", "G", 1, 20),
        ("fish", "303", "Iron", "MG", 1, 3),
    ]
    return [
        make_df(spark, table, rows)
        for table, rows in zip(INPUT_TABLES, (prices, crosswalk, profile))
    ]


@pytest.fixture
def ranked(warehouse, ranking_inputs):
    for table, df in zip(INPUT_TABLES, ranking_inputs):
        warehouse.replace(table, df.coalesce(1))
    warehouse.replace(PER_DOLLAR, recompute_nutrition_per_dollar(warehouse))
    return warehouse


def recompute_nutrition_per_dollar(warehouse):
    return marts.fct_nutrition_per_dollar(*map(warehouse.read, INPUT_TABLES))


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranking_partition_count_accounts_for_join_fan_out(
    spark, ranking_inputs, small_tasks
):
    prices_df = make_df(
        spark,
        tables.FCT_FMAP_PRICES,
        [make_price_row(1, n, 0, "1") for n in range(500)],
    )
    ranked_df = marts.fct_nutrition_per_dollar(prices_df, *ranking_inputs[1:])
    assert ", 501), REPARTITION_BY_NUM" in plan(ranked_df)


def test_hash_collisions_are_not_counted_as_duplicate_keys(spark, no_broadcasts):
    rows = [(1, None, 1), (None, 1, 1), (2, 2, -1), (2, 2, 1), (3, 3, -1), (1, 4, None)]
    dfs_by_name = {
        "child": make_df(spark, "a bigint, b bigint, v bigint", rows),
        "parent": make_df(spark, "id bigint", [(1,)]),
    }
    foreign_key = checks.ForeignKey("a", "parent", "id")
    suite = [checks.TableChecks("child", ("a", "b"), ("b",), {"v": 0}, foreign_key)]
    report_df = checks.quality_report(dfs_by_name.get, suite, stored=True)
    assert collect_sorted_rows(report_df, "check_kind", "failures", "checked_rows") == [
        ("grain", 1, 6),
        ("minimum", 2, 6),
        ("not_null", 1, 6),
        ("relationship", 3, 6),
    ]


@pytest.fixture
def priced(spark, warehouse):
    items_df = make_df(spark, tables.BLS_SERIES_ITEMS, [("A", "Eggs", "dozen")])
    rows = [
        row
        for series in ("A", "B", None)
        for row in builders.make_observations(series, [1, 2])
    ]
    raw_df = make_df(spark, tables.RAW_PRICES_BLS, rows)
    warehouse.replace(tables.BLS_SERIES_ITEMS, items_df)
    warehouse.replace(tables.FCT_BLS_PRICES, staging.stg_prices_bls(raw_df, items_df))
    return warehouse


@pytest.fixture
def observed(spark, small_tasks):
    rows = [
        row for n in range(50) for row in builders.make_observations(f"S{n}", [1] * 20)
    ]
    return make_df(spark, tables.RAW_PRICES_BLS, rows)


def assert_repartitioned_first(df):
    """Assert the plan has one shuffle, sized by row count, with no sort or aggregate before it."""
    _, scan_side = plan(df).split("Exchange hashpartitioning")
    assert ", 501), REPARTITION_BY_NUM" in scan_side
    assert "Sort" not in scan_side and "Aggregate" not in scan_side


def test_observations_are_repartitioned_before_deduplication(observed):
    assert_repartitioned_first(staging.deduplicate_series_prices(observed))


def test_observations_are_repartitioned_before_grain_check(observed):
    assert_repartitioned_first(
        checks.check_grain(observed, ["series_id", "year", "period"])
    )


def test_observations_are_repartitioned_before_building_price_history(observed):
    assert_repartitioned_first(build_series_price_history(observed))


def test_restore_files_does_not_use_arrow_batches(spark, tmp_path):
    files = {"a.json": b"{}", "b.xlsx": b"\x00\xff", "empty.json": b""}
    archive_df = make_df(
        spark, "source_file string, content binary", list(files.items())
    )
    with patch.object(type(archive_df), "mapInArrow", side_effect=AssertionError):
        restore_files(archive_df, str(tmp_path))
    assert {name: (tmp_path / name).read_bytes() for name in files} == files
