"""Queries that replay the data directory through a stream, restarting it after each batch."""

from pyspark.sql import DataFrame, SparkSession

from pricelens.plans import staging
from pricelens.queries.dataset import RUN_TIME, Dataset
from pricelens.runtime import new_scratch_dir
from pricelens.sources.feeds import FOOD_PAGES, PRICE_WORKBOOKS, SERIES_RESPONSES, Feed
from pricelens.streaming import live_tables
from pricelens.streaming.ingest import incremental_ingest
from pricelens.streaming.replay import replay_files, replay_rows

NUM_REPLAY_BATCHES = 3


def stream_ingest_food_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally append food pages to the raw table with exactly-once semantics."""
    return _replay_feed(Dataset(spark, data_dir), FOOD_PAGES)


def stream_ingest_series_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally append series responses to the raw table and return staged monthly prices."""
    data = Dataset(spark, data_dir)
    return staging.stg_prices_bls(
        _replay_feed(data, SERIES_RESPONSES), data.bls_series_items
    )


def stream_ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally append workbooks to the raw table and return staged regional prices."""
    return staging.stg_prices_fmap(
        _replay_feed(Dataset(spark, data_dir), PRICE_WORKBOOKS)
    )


def stream_series_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest price and inflation per series from a stream of observations."""
    data = Dataset(spark, data_dir)
    return _replay_into_live_table(
        data, live_tables.LiveSeriesInflation(data.warehouse(), data.bls_series_items)
    )


def stream_nutrient_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the category nutrient profiles from a stream of new and revised foods."""
    data = Dataset(spark, data_dir)
    live_table = live_tables.LiveNutrientProfile(data.warehouse())
    return _replay_into_live_table(data, live_table).drop("nutrient_name")


def stream_nutrition_per_dollar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the nutrient-per-dollar rankings from a stream of regional prices."""
    data = Dataset(spark, data_dir)
    live_table = live_tables.LiveNutritionPerDollar(
        data.warehouse(), data.category_crosswalk, data.mapped_profile()
    )
    return _replay_into_live_table(data, live_table)


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track volume and data quality issues per load date from a stream of observations."""
    data = Dataset(spark, data_dir)
    return _replay_into_live_table(
        data, live_tables.LiveLoadMonitor(data.warehouse(), data.bls_series_items)
    )


def _replay_feed(data: Dataset, feed: Feed) -> DataFrame:
    warehouse = data.warehouse()
    landing_dir = new_scratch_dir(data.spark, "landing")
    for _ in replay_files(
        data.archive(feed), feed.folder(landing_dir), NUM_REPLAY_BATCHES
    ):
        incremental_ingest(warehouse, landing_dir, feed, RUN_TIME)
    return warehouse.read(feed.table)


def _replay_into_live_table(
    data: Dataset, live_table: live_tables.LiveTable
) -> DataFrame:
    input_dir = new_scratch_dir(data.spark, "inbox")
    for _ in replay_rows(data.table(live_table.source), input_dir, NUM_REPLAY_BATCHES):
        live_table.follow(input_dir).awaitTermination()
    return live_table.read()
