"""Queries that run data quality checks and audits."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.jobs.gate import run_gate
from pricelens.operators import checks
from pricelens.plans import audits, marts, quality
from pricelens.queries.dataset import Dataset
from pricelens.runtime import materialize_all
from pricelens.tables import AREA_MONTH_KEY, NUTRIENT_KEY, SERIES_MONTH_KEY


def quality_gate_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality checks on the lookups and staging views, and report each result."""
    data = Dataset(spark, data_dir)
    return _run_quality_report(data, quality.STAGING_CHECKS, data.model)


def quality_gate_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality checks on the analytics tables, and report each result."""
    data = Dataset(spark, data_dir)
    crosswalk_df = data.category_crosswalk
    prices_df, profile_df = materialize_all(data.fct_fmap_prices, data.dim_nutrition)
    tables = {
        "category_crosswalk": crosswalk_df,
        "fct_bls_prices": data.fct_bls_prices,
        "fct_fmap_prices": prices_df,
        "dim_nutrition": profile_df,
        "fct_nutrition_per_dollar": marts.fct_nutrition_per_dollar(
            prices_df, crosswalk_df, profile_df
        ),
    }
    return _run_quality_report(data, quality.ANALYTICS_CHECKS, tables.get)


def check_missing_price_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regional prices with nulls in required columns, one row per null value."""
    prices_df = Dataset(spark, data_dir).stg_prices_fmap
    return checks.check_not_null(prices_df, *quality.REQUIRED_PRICE_COLUMNS).select(
        *AREA_MONTH_KEY, "missing_column", "efpg_name", "region_name", "mean_unit_value"
    )


def check_repeated_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return food IDs duplicated by overlapping searches and reloads."""
    file_count = F.count_distinct("source_file").alias("file_count")
    return checks.check_unique(
        Dataset(spark, data_dir).raw_nutrition, "fdc_id", file_count
    )


def check_repeated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate raw (series, year, period) keys; differing values indicate a conflict."""
    raw_df = Dataset(spark, data_dir).raw_prices_bls
    value_count = F.count_distinct("value").alias("value_count")
    return checks.check_grain(raw_df, ["series_id", "year", "period"], value_count)


def check_negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return negative per-dollar amounts with their underlying price and nutrient amount."""
    amounts_df = Dataset(spark, data_dir).fct_nutrition_per_dollar.select(
        *AREA_MONTH_KEY,
        *NUTRIENT_KEY,
        "mean_unit_value",
        "amount_per_100g",
        "amount_per_dollar"
    )
    return checks.check_range(amounts_df, "amount_per_dollar", min_value=0)


def check_unlabelled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly prices whose series is missing from the label lookup."""
    data = Dataset(spark, data_dir)
    prices_df = data.unlabelled_prices.select(*SERIES_MONTH_KEY, "price_usd")
    return checks.check_relationship(
        prices_df, "series_id", data.bls_series_items, "series_id"
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys and value types in the raw payloads to detect schema drift."""
    data = Dataset(spark, data_dir)
    return audits.profile_payload_fields(data.raw_nutrition, data.raw_prices_fmap)


def staging_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw rows with staging as kept, superseded or dropped, with the reason."""
    data = Dataset(spark, data_dir)
    return audits.reconcile_staging_rows(
        data.raw_nutrition, data.raw_prices_bls, data.raw_prices_fmap
    )


def unit_value_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regional prices that are inconsistent with their reported dollars and grams."""
    return audits.reconcile_unit_values(Dataset(spark, data_dir).stg_prices_fmap)


def distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of foods and series by load date."""
    data = Dataset(spark, data_dir)
    return audits.estimate_distinct_keys(data.raw_nutrition, data.raw_prices_bls)


def _run_quality_report(
    data: Dataset,
    suite: Sequence[checks.TableChecks],
    read_table: Callable[[str], DataFrame],
) -> DataFrame:
    return run_gate(data.warehouse(), suite, read_table).report.drop("checked_rows")
