"""Queries that build and publish the staging views and the analytics tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricelens import tables
from pricelens.jobs import build
from pricelens.jobs.refresh import refresh_tables
from pricelens.plans import marts
from pricelens.queries.dataset import RUN_TIME, Dataset
from pricelens.sources.feeds import FEEDS
from pricelens.sources.warehouse import Warehouse


def stg_nutrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view with one cleaned row per food."""
    return _publish_and_read_view(Dataset(spark, data_dir), "stg_nutrition")


def stg_prices_bls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view with one labelled retail price per series and month."""
    return _publish_and_read_view(Dataset(spark, data_dir), "stg_prices_bls")


def stg_prices_fmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view with one price per category, region and month."""
    return _publish_and_read_view(Dataset(spark, data_dir), "stg_prices_fmap")


def stg_fmap_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view with the six supplemental indexes per category, region and month."""
    return _publish_and_read_view(Dataset(spark, data_dir), "stg_fmap_price_index")


def fct_bls_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly retail price fact table, typed and labelled, with revisions resolved."""
    data = Dataset(spark, data_dir)
    staging_df = _publish_and_read_view(data, "stg_prices_bls")
    return data.published(tables.FCT_BLS_PRICES, marts.fct_bls_prices(staging_df))


def fct_fmap_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the regional price fact table, enriched with the supplemental indexes."""
    data = Dataset(spark, data_dir)
    return data.published(tables.FCT_FMAP_PRICES, data.fct_fmap_prices)


def dim_nutrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension table of median nutrient amounts per food category."""
    data = Dataset(spark, data_dir)
    return data.published(tables.DIM_NUTRITION, data.dim_nutrition)


def fct_nutrition_per_dollar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of nutrient amounts per dollar, ranked per region and month."""
    data = Dataset(spark, data_dir)
    return data.published(
        tables.FCT_NUTRITION_PER_DOLLAR, data.fct_nutrition_per_dollar
    )


def build_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lookups and all models from the raw tables, and return their row counts."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse(*tables.RAW_TABLES)
    build.publish_lookups(warehouse, data.category_crosswalk, data.bls_series_items)
    build.build_analytics(warehouse)
    return build.published_inventory(warehouse)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the landing files and return a summary of its tables and checks."""
    data = Dataset(spark, data_dir)
    return _build_daily_job(data, data.warehouse())().summary


def daily_refresh_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the daily job before its last table, resume it, and read that table."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse()
    run_job = _build_daily_job(data, warehouse)
    run_job(stop_after="base_tables")
    run_job(resume=True)
    return warehouse.read(tables.FCT_NUTRITION_PER_DOLLAR).select(
        *tables.FCT_NUTRITION_PER_DOLLAR.key,
        "mean_unit_value",
        "fdc_food_category",
        "amount_per_100g",
        "amount_per_dollar",
        "nutrient_rank",
    )


def _publish_and_read_view(data: Dataset, name: str) -> DataFrame:
    warehouse = data.warehouse()
    warehouse.publish_view(name, data.model(name))
    return warehouse.read_view(name)


def _build_daily_job(data: Dataset, warehouse: Warehouse) -> partial:
    lookups = data.category_crosswalk, data.bls_series_items
    return partial(
        refresh_tables, warehouse, data.restore_landing(*FEEDS), *lookups, RUN_TIME
    )
