"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest

from pricelens import tables
from pricelens.operators import checks, latest
from pricelens.plans import forecast, marts
from pricelens.queries.dataset import RUN_TIME, Dataset
from pricelens.runtime import materialize
from pricelens.sources.sinks import write_clustered


@pytest.fixture
def data(spark, data_root):
    return Dataset(spark, str(data_root / "sf0.001"))


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan()


def get_final_plan(df) -> str:
    return get_executed_plan(df).toString().partition("== Initial Plan ==")[0]


def test_staging_pushes_down_filters_parses_once_and_deduplicates_before_shuffle(data):
    plan = get_final_plan(data.stg_prices_fmap)
    assert "PushedFilters: [IsNotNull(sheet_name)" in plan
    assert plan.count("from_json(") == 1
    _, below_shuffle = plan.split("Exchange hashpartitioning")
    assert re.search(r"WindowGroupLimit .* Partial", below_shuffle)


def test_hot_key_shuffles_one_row_per_input_partition(spark, configured):
    df = spark.range(0, 90_000, numPartitions=6).selectExpr(
        "id < 0 AS key", "id AS version"
    )
    with configured({"spark.sql.adaptive.enabled": "false"}):
        node = get_executed_plan(latest.keep_latest(df, ["key"], ["version"]))
    while node.nodeName() != "Exchange":
        node = node.children().head()
    assert node.metrics().apply("shuffleRecordsWritten").value() == 6


def test_exact_medians_scan_and_parse_foods_once(data):
    plan = get_final_plan(data.dim_nutrition)
    assert plan.count("FileScan") == 1
    assert "ReusedExchange" in plan


def test_latest_snapshot_deduplicates_file_names_before_parsing(data, monkeypatch):
    plans = []
    monkeypatch.setattr(
        latest, "as_lookup", lambda df: plans.append(get_final_plan(df)) or df
    )
    latest.latest_snapshot(data.raw_prices_bls)
    (plan,) = plans
    assert plan.count("FileScan") == 1
    below_shuffle = plan.rpartition("Exchange")[2]
    assert "HashAggregate(keys=[source_file" in below_shuffle
    assert "regexp_" not in below_shuffle


def test_prices_are_sorted_before_fan_out_join_and_not_shuffled_after(data):
    prices_df = materialize(data.stg_prices_fmap)
    profile_df = materialize(data.dim_nutrition)
    plan = get_final_plan(
        marts.fct_nutrition_per_dollar(prices_df, data.category_crosswalk, profile_df)
    )
    above_fan_out, below_fan_out = plan.split("BroadcastHashJoin [fdc_food_category")
    assert "Sort [region_code" in below_fan_out
    assert "Window" in above_fan_out
    assert "Exchange" not in above_fan_out


def test_forecast_uses_one_shuffle_and_no_python_udfs(data):
    plan = get_final_plan(
        forecast.fct_bls_forecast(materialize(data.fct_bls_prices), RUN_TIME)
    )
    assert plan.count("Exchange") == 1
    assert not re.search("Python|Pandas|Arrow", plan)


def test_relationship_check_sort_merge_join_runs_after_deduplication(
    data, no_broadcasts
):
    prices_df = data.unlabelled_prices
    items_df = data.bls_series_items
    plan = get_final_plan(
        checks.check_relationship(prices_df, "series_id", items_df, "series_id")
    )
    assert plan.index("SortMergeJoin") < plan.index("WindowGroupLimit")


def test_clustered_write_enables_data_skipping_on_nutrient_filter(spark, tmp_path):
    df = spark.range(0, 200_000, numPartitions=2).selectExpr(
        "string(id % 50) nutrient_number"
    )
    write_clustered(
        df, str(tmp_path / "rows"), tables.FCT_NUTRITION_PER_DOLLAR.cluster_by
    )
    filtered_df = spark.read.parquet(str(tmp_path / "rows")).where(
        "nutrient_number = '23'"
    )
    rows_scanned = (
        get_executed_plan(filtered_df)
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )
    assert 4_000 <= rows_scanned < 20_000
