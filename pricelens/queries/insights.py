"""Queries for analysts and curators: nutrient value, price behaviour and the crosswalk."""

from pyspark.sql import DataFrame, SparkSession

from pricelens.plans import crosswalk, marts, nutrition, prices, staging
from pricelens.queries.dataset import Dataset


def food_nutrient_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one amount per generic food, nutrient and unit."""
    return marts.food_nutrient_values(Dataset(spark, data_dir).stg_nutrition)


def dim_nutrition_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category nutrient profiles in a single pass using approximate medians."""
    return marts.dim_nutrition_approx(Dataset(spark, data_dir).stg_nutrition)


def nutrient_outlier_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foods whose nutrient amounts are outliers within their category."""
    return nutrition.find_nutrient_outliers(food_nutrient_values(spark, data_dir))


def nutrition_per_dollar_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the per-dollar amounts of the seven headline nutrients into columns."""
    data = Dataset(spark, data_dir)
    return nutrition.pivot_nutrition_per_dollar(
        data.stg_prices_fmap, data.category_crosswalk, data.mapped_profile()
    )


def best_value_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find how long each category remains a region's cheapest source of a nutrient."""
    return nutrition.find_best_value_streaks(
        Dataset(spark, data_dir).fct_nutrition_per_dollar
    )


def top_foods_per_dollar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten individual foods by protein per dollar for each region and month."""
    data = Dataset(spark, data_dir)
    nutrient_values = marts.food_nutrient_values(data.mapped_foods)
    return nutrition.get_top_foods_per_dollar(
        data.stg_prices_fmap, data.category_crosswalk, nutrient_values
    )


def series_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each monthly retail price with its validity interval."""
    return prices.build_series_price_history(Dataset(spark, data_dir).raw_prices_bls)


def price_revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and revised retail prices per load date and summarise the revision sizes."""
    return prices.summarize_price_revisions(series_price_history(spark, data_dir))


def calendar_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retail inflation by calendar offset, so gaps never shift the comparison month."""
    return prices.calendar_inflation(Dataset(spark, data_dir).unlabelled_series)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing months within each retail series."""
    return prices.series_gaps(Dataset(spark, data_dir).unlabelled_series)


def chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an expenditure-weighted chained food price index per region and month."""
    purchases = staging.deduplicate_area_purchases(
        Dataset(spark, data_dir).raw_prices_fmap
    )
    return prices.compute_chained_price_index(purchases)


def price_index_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each supplemental index method's deviation from the main workbook's index."""
    data = Dataset(spark, data_dir)
    return prices.compare_price_indexes(data.stg_prices_fmap, data.stg_fmap_price_index)


def regional_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's monthly premium or discount relative to the national price."""
    return prices.compute_regional_price_premium(
        Dataset(spark, data_dir).stg_prices_fmap
    )


def category_annual_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual mean prices and their year-over-year change per category and region."""
    return prices.compute_category_annual_inflation(
        Dataset(spark, data_dir).stg_prices_fmap
    )


def area_price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles across metro areas for each category and month."""
    return prices.estimate_area_price_quantiles(
        Dataset(spark, data_dir).stg_prices_fmap
    )


def fill_missing_area_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute prices for the missing months within each regional price series."""
    return prices.fill_missing_area_prices(Dataset(spark, data_dir).stg_prices_fmap)


def crosswalk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which price categories are in the per-dollar table and why the rest are excluded."""
    data = Dataset(spark, data_dir)
    return crosswalk.crosswalk_coverage(
        data.stg_prices_fmap, data.category_crosswalk, data.mapped_profile()
    )


def crosswalk_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the three best-matching nutrition categories for each unmapped price category."""
    data = Dataset(spark, data_dir)
    return crosswalk.suggest_crosswalk_mappings(
        data.stg_prices_fmap, data.category_crosswalk, data.stg_nutrition
    )
