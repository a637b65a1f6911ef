"""Tests that retail price tasks are sized by row count, using synthetic data and lowered limits."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from pricelens import tables
from pricelens.queries.dataset import Dataset
from pricelens.queries.registry import available_queries
from tests import builders
from tests.compare import collect_sorted_rows

SERIES_IDS = [f"S{number}" for number in range(50)]
NUM_MONTHS = 20

SERIES_QUERIES = [
    "series_gaps",
    "calendar_inflation",
    "seasonal_lag_features",
    "fit_series_ridge",
    "forecast_year_ahead",
    "backtest_one_step",
    "forecast_penalty_search",
    "fct_bls_forecast",
    "forecast_summary",
    "accuracy_leaderboard",
    "history_for_forecast",
    "actuals_with_forecast",
    "series_inflation",
    "latest_month_snapshot",
]


@pytest.fixture
def tasks(spark, monkeypatch) -> int:
    """Lower ROWS_PER_TASK and return the expected task count for the full price dataset."""
    monkeypatch.setattr("pricelens.operators.sizing.ROWS_PER_TASK", 80)
    return max(
        spark.sparkContext.defaultParallelism, len(SERIES_IDS) * NUM_MONTHS // 80 + 1
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    prices_dir = tmp_path_factory.mktemp("prices")
    prices = [1 + month % 7 for month in range(NUM_MONTHS)]
    rows_by_table = {
        tables.RAW_PRICES_BLS: [
            row for s in SERIES_IDS for row in builders.make_observations(s, prices)
        ],
        tables.BLS_SERIES_ITEMS: [
            (series_id, f"Item {series_id}", "each") for series_id in SERIES_IDS
        ],
    }
    for table, rows in rows_by_table.items():
        path = prices_dir / f"{table.name}.parquet"
        pq.write_table(builders.make_arrow_table(table, rows), path, row_group_size=10)
    return str(prices_dir)


@pytest.fixture
def shuffle_widths(spark, data_dir, monkeypatch):
    """Return a query runner that reports series_id shuffle partition counts, including writes."""
    dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    def get_partition_counts(query_name: str) -> set[int]:
        dfs.append(available_queries()[query_name](spark, data_dir))
        plans = "".join(
            df._jdf.queryExecution().executedPlan().toString() for df in dfs
        )
        return set(
            map(int, re.findall(r"Exchange \w+\(series_id.*?, (\d+)\), ", plans))
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return get_partition_counts


@pytest.mark.parametrize("published", [False, True])
def test_observation_input_splits_are_sized_by_row_count(
    spark, data_dir, configured, monkeypatch, published
):
    monkeypatch.setattr("pricelens.operators.sizing.ROWS_PER_SPLIT", 10)
    dataset = Dataset(spark, data_dir)
    table = tables.RAW_PRICES_BLS
    with configured({"spark.sql.files.openCostInBytes": "1"}):
        original_conf = spark.conf.getAll
        raw_df = (
            dataset.warehouse(table).read(table)
            if published
            else dataset.raw_prices_bls
        )
        split_sizes_df = (
            raw_df.selectExpr("spark_partition_id() AS split").groupBy("split").count()
        )
        assert max(size for _, size in split_sizes_df.collect()) <= 40
        assert raw_df.sparkSession is spark and spark.conf.getAll == original_conf
    assert collect_sorted_rows(raw_df) == collect_sorted_rows(
        spark.read.parquet(dataset.location(table.name))
    )


def test_split_read_supports_session_reused_with_different_config(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr("pricelens.operators.sizing.ROWS_PER_SPLIT", 10)
    startup_only_conf = {"spark.task.maxFailures": "9"}
    reused_session = SparkSession(
        spark.sparkContext, spark.newSession()._jsparkSession, startup_only_conf
    )
    assert (
        Dataset(reused_session, data_dir).raw_prices_bls.count()
        == len(SERIES_IDS) * NUM_MONTHS
    )


def test_label_shuffle_join_is_sized_by_row_count(shuffle_widths, tasks, no_broadcasts):
    assert shuffle_widths("fct_bls_prices") == {tasks}


def test_forecast_shuffle_join_is_sized_by_row_count(
    shuffle_widths, tasks, no_broadcasts
):
    assert shuffle_widths("actuals_with_forecast") == {tasks}


def test_inflation_is_sorted_across_partitions(spark, data_dir, tasks):
    rows = available_queries()["series_inflation"](spark, data_dir).collect()
    expected = [
        (series_id, builders.month(n))
        for series_id in sorted(SERIES_IDS)
        for n in range(NUM_MONTHS)
    ]
    assert [(row.series_id, row.month_date) for row in rows] == expected


@pytest.mark.parametrize("name", SERIES_QUERIES)
def test_series_query_shuffles_are_sized_by_row_count(shuffle_widths, tasks, name):
    assert shuffle_widths(name) == {tasks}
