"""Queries for dashboard filters, charts and top-N rankings, using the default selections."""

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators.sizing import range_partition_by_row_count
from pricelens.plans import marts, serving, staging
from pricelens.queries.dataset import RUN_TIME, Dataset
from pricelens.runtime import materialize
from pricelens.tables import FCT_BLS_PRICES, FCT_FMAP_PRICES, FCT_NUTRITION_PER_DOLLAR


def serving_price_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dashboard columns of the published regional prices, with decimals as floats."""
    data = Dataset(spark, data_dir)
    return serving.build_price_extract(
        data.published(FCT_FMAP_PRICES, data.fct_fmap_prices)
    )


def serving_observation_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw retail observations with columns renamed and prices cast to float or null."""
    return serving.build_observation_extract(Dataset(spark, data_dir).raw_prices_bls)


def price_trend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the national monthly prices of the first five categories."""
    return serving.get_price_trend_by_category(
        _materialize_price_extract(Dataset(spark, data_dir))
    )


def price_trend_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the first category's monthly prices across five regions."""
    return serving.get_price_trend_by_region(
        _materialize_price_extract(Dataset(spark, data_dir))
    )


def series_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year retail inflation, sorted by series and month."""
    data = Dataset(spark, data_dir)
    prices = range_partition_by_row_count(
        data.fct_bls_prices, data.raw_prices_bls.count(), "series_id"
    )
    return serving.sort_by_series_and_month(serving.series_inflation(prices))


def latest_month_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and inflation of every labelled item in the latest month."""
    return serving.latest_month_snapshot(Dataset(spark, data_dir).labelled_series)


def recent_series_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every labelled item's prices for the last four calendar years."""
    return serving.get_recent_prices(
        Dataset(spark, data_dir).fct_bls_prices, RUN_TIME.year
    )


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region, category, month and item filter options with their sort positions."""
    data = Dataset(spark, data_dir)
    priced_series = data.retail_price_versions.select("series_id").distinct()
    items = staging.join_series_labels(priced_series, data.bls_series_items)
    return serving.get_dimension_values(data.stg_prices_fmap, items)


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range covered by each price table."""
    data = Dataset(spark, data_dir)
    # A category has a profile if and only if one of its generic foods has a nutrient entry.
    nutrient_entries = marts.unnest_nutrients(
        marts.filter_generic_foods(data.mapped_foods)
    )
    category_months = materialize(
        data.area_price_versions.select("efpg_code", "month_date").distinct()
    )
    months_with_profile = marts.filter_prices_with_profile(
        category_months, data.category_crosswalk, nutrient_entries
    )
    return serving.get_date_coverage(
        {
            FCT_FMAP_PRICES.name: category_months,
            FCT_BLS_PRICES.name: data.retail_price_versions,
            FCT_NUTRITION_PER_DOLLAR.name: months_with_profile,
        }
    )


def nutrient_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the nutrients that can be ranked per dollar, with their display labels."""
    data = Dataset(spark, data_dir)
    prices = data.area_price_versions
    profile = data.mapped_profile()
    return serving.get_nutrient_options(
        marts.filter_profile_with_prices(prices, data.category_crosswalk, profile)
    )


def nutrient_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full per-dollar table, then read only its protein rows."""
    data = Dataset(spark, data_dir)
    published = data.published(FCT_NUTRITION_PER_DOLLAR, data.fct_nutrition_per_dollar)
    return serving.filter_by_nutrient(published)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's top ten categories by protein per dollar in its latest month."""
    data = Dataset(spark, data_dir)
    return serving.get_top_categories(
        data.per_dollar(data.mapped_profile(serving.PROTEIN))
    )


def top_ranked_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-value categories per nutrient, region and month, including ties."""
    return serving.get_top_ranked_per_group(
        Dataset(spark, data_dir).fct_nutrition_per_dollar
    )


def _materialize_price_extract(data: Dataset) -> DataFrame:
    """Materialise the price extract, since it is also read to find the default selections."""
    return materialize(serving.build_price_extract(data.stg_prices_fmap))
