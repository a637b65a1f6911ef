"""Price reports: revisions, gaps, regional premiums, inflation, and index methods."""

import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.arithmetic import snap_to_zero, evaluate_exact, percent_change
from pricelens.functions.dates import month_index, next_month, utc_date
from pricelens.operators.frames import drop_null_rows
from pricelens.operators.joins import as_lookup
from pricelens.operators.latest import keep_latest
from pricelens.operators.panel import estimate_gaps
from pricelens.operators.quantiles import approximate_quantiles
from pricelens.operators.sizing import repartition_by_row_count
from pricelens.plans.staging import (
    INDEX_FIELDS,
    OBSERVATION_VERSION_COLUMNS,
    retail_price_versions,
)
from pricelens.runtime import materialize
from pricelens.tables import AREA_MONTH_KEY, AREA_SERIES_KEY, REGION_MONTH_KEY

NATIONAL_REGION_CODE = 0
# Codes 1 to 4 are aggregate regions; all other non-national codes are metro areas.
MAX_AGGREGATE_REGION_CODE = 4

SPREAD_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def build_series_price_history(raw: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each monthly retail price, with validity based on load time.

    Each series-month is first deduplicated to one price per load, so the number of loads bounds
    the window partition size.
    """
    key = ("series_id", "month_date")
    observations = repartition_by_row_count(
        drop_null_rows(retail_price_versions(raw), *key), raw.count(), *key
    )
    latest_per_load = keep_latest(
        observations, [*key, "loaded_at"], OBSERVATION_VERSION_COLUMNS
    )
    version_window = Window.partitionBy(*key).orderBy("loaded_at")
    return (
        latest_per_load.withColumn(
            "price_before", F.lag("price_usd").over(version_window)
        )
        .filter(~F.col("price_usd").eqNullSafe(F.col("price_before")))
        .select(
            *key,
            F.row_number().over(version_window).cast("long").alias("version_no"),
            "price_usd",
            F.col("loaded_at").alias("valid_from"),
            F.lead("loaded_at").over(version_window).alias("valid_to"),
        )
    )


def summarize_price_revisions(history: DataFrame) -> DataFrame:
    """Count new and revised prices and summarize revision sizes per UTC load date."""
    version_window = Window.partitionBy("series_id", "month_date").orderBy("valid_from")
    price = F.col("price_usd").cast("double")
    revision_pct = F.abs(percent_change(price, F.lag(price).over(version_window)))
    return (
        history.withColumn("revision_pct", revision_pct)
        .groupBy(utc_date(F.col("valid_from")).alias("load_date"))
        .agg(
            F.count_if(F.col("version_no") == 1).alias("new_prices"),
            F.count_if(F.col("version_no") > 1).alias("revised_prices"),
            F.avg("revision_pct").alias("mean_abs_revision_pct"),
            F.max("revision_pct").alias("max_abs_revision_pct"),
        )
    )


def calendar_inflation(prices: DataFrame) -> DataFrame:
    """Compute MoM and YoY inflation by calendar month; null if the comparison month is missing."""
    price = F.col("price_usd").cast("double")
    series_window = Window.partitionBy("series_id").orderBy(
        month_index(F.col("month_date"))
    )

    def compute_pct_change(months: int) -> Column:
        return percent_change(
            price, F.max(price).over(series_window.rangeBetween(-months, -months))
        )

    return drop_null_rows(prices, "series_id", "month_date").select(
        "series_id",
        "month_date",
        price.alias("price_usd"),
        compute_pct_change(1).alias("mom_pct"),
        compute_pct_change(12).alias("yoy_pct"),
    )


def series_gaps(prices: DataFrame) -> DataFrame:
    """Find runs of missing months within each series, where row-based lags look too far back."""
    series_window = Window.partitionBy("series_id").orderBy("month_date")
    month = F.col("month_date")
    prev_month = F.lag("month_date").over(series_window)
    intervals = drop_null_rows(prices, "series_id", "month_date").select(
        "series_id",
        next_month(prev_month).alias("first_missing"),
        F.add_months(month, -1).alias("last_missing"),
        (month_index(month) - month_index(prev_month) - 1).alias("missing_months"),
        F.lag("price_usd").over(series_window).alias("price_before"),
        F.col("price_usd").alias("price_after"),
    )
    return intervals.filter(F.col("missing_months") > 0)


def usable_prices(area_prices: DataFrame) -> DataFrame:
    """Keep positive regional prices with non-null category and region codes."""
    return drop_null_rows(area_prices, *AREA_SERIES_KEY).filter(
        F.col("mean_unit_value") > 0
    )


def compute_regional_price_premium(area_prices: DataFrame) -> DataFrame:
    """Compare regional and national price levels over the categories priced in both.

    ``price_ratio`` is the geometric mean of the price ratios (a Jevons index).
    """
    prices = materialize(
        usable_prices(area_prices).select(*AREA_MONTH_KEY, "mean_unit_value")
    )
    is_national = F.col("region_code") == NATIONAL_REGION_CODE
    regional_price = F.col("mean_unit_value")
    national_price = F.col("national_price")
    benchmarks = prices.filter(is_national).select(
        "efpg_code", "month_date", regional_price.alias("national_price")
    )
    log_ratio = F.log(regional_price.cast("double") / national_price.cast("double"))
    return (
        prices.filter(~is_national)
        .join(as_lookup(benchmarks), ["efpg_code", "month_date"])
        .groupBy(*REGION_MONTH_KEY)
        .agg(
            F.count("*").alias("category_count"),
            F.exp(F.avg(log_ratio)).alias("price_ratio"),
            F.count_if(regional_price > national_price).alias("dearer_count"),
        )
    )


def compute_category_annual_inflation(area_prices: DataFrame) -> DataFrame:
    """Compute calendar-year mean prices and their YoY change per category and region."""
    # A decimal sum is exact, so the mean does not depend on row order.
    mean_price = F.sum("mean_unit_value").cast("double") / F.count("*")
    annual_prices = (
        usable_prices(area_prices)
        .groupBy(*AREA_SERIES_KEY, "year")
        .agg(F.count("*").alias("month_count"), mean_price.alias("mean_price"))
    )
    prev_year_window = (
        Window.partitionBy(*AREA_SERIES_KEY).orderBy("year").rangeBetween(-1, -1)
    )
    yoy_pct = percent_change(
        F.col("mean_price"), F.max("mean_price").over(prev_year_window)
    )
    return annual_prices.withColumn("yoy_pct", snap_to_zero(yoy_pct))


def compute_chained_price_index(purchases: DataFrame) -> DataFrame:
    """Compute a monthly chained Törnqvist index of overall food prices for each region.

    Each monthly link is the mean log price change of the categories purchased in both that month
    and the previous one, weighted by their mean expenditure share. A month with purchases but no
    matched categories becomes the ``base_month`` of a new chain, with a ``price_index`` of 100.
    """
    series_window = Window.partitionBy(*AREA_SERIES_KEY).orderBy("month_date")
    price = F.col("mean_unit_value").cast("double")
    spend = F.col("purchase_dollars").cast("double")
    is_consecutive = F.col("month_date") == next_month(
        F.lag("month_date").over(series_window)
    )
    price_changes = usable_prices(purchases.filter(spend > 0)).select(
        *REGION_MONTH_KEY,
        F.when(is_consecutive, F.log(price / F.lag(price).over(series_window))).alias(
            "log_change"
        ),
        F.when(is_consecutive, spend).alias("spent"),
        F.when(is_consecutive, F.lag(spend).over(series_window)).alias("spent_before"),
    )
    weight_cols = ("spent", "spent_before")
    current_weighted, prev_weighted = (
        F.sum(F.col(w) * F.col("log_change")) / F.sum(w) for w in weight_cols
    )
    links = price_changes.groupBy(*REGION_MONTH_KEY).agg(
        F.count("log_change").alias("category_count"),
        ((current_weighted + prev_weighted) / 2).alias("log_link"),
    )
    region_window = Window.partitionBy("region_code").orderBy("month_date")
    base_month = F.max(F.when(F.col("category_count") == 0, F.col("month_date"))).over(
        region_window
    )
    chain_window = Window.partitionBy("region_code", "base_month").orderBy("month_date")
    return links.withColumn("base_month", base_month).select(
        *REGION_MONTH_KEY,
        "base_month",
        "category_count",
        (100 * F.exp(F.zeroifnull(F.sum("log_link").over(chain_window)))).alias(
            "price_index"
        ),
    )


def compare_price_indexes(
    staged_prices: DataFrame, staged_indexes: DataFrame
) -> DataFrame:
    """Summarize each supplemental index method's deviation from the main workbook's GEKS index."""
    method_cols = [
        F.col(name).alias(name.removeprefix("price_index_")) for name in INDEX_FIELDS
    ]
    indexes = staged_prices.join(staged_indexes, list(AREA_MONTH_KEY)).select(
        *AREA_SERIES_KEY, "price_index_geks", *method_cols
    )
    deviation = evaluate_exact(
        operator.sub, F.col("index_value"), F.col("price_index_geks")
    )
    unpivoted = indexes.unpivot(
        [*AREA_SERIES_KEY, "price_index_geks"], None, "index_method", "index_value"
    )
    return (
        drop_null_rows(unpivoted, "index_value", "price_index_geks")
        .withColumn("gap", deviation)
        .groupBy(*AREA_SERIES_KEY, "index_method")
        .agg(
            F.count("*").alias("month_count"),
            F.avg(F.abs("gap").cast("double")).alias("mean_abs_gap"),
            F.min("gap").alias("min_gap"),
            F.max("gap").alias("max_gap"),
        )
    )


def estimate_area_price_quantiles(
    area_prices: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate price quantiles across metro areas per category and month via mergeable sketches."""
    is_metro = ~F.col("region_code").between(
        NATIONAL_REGION_CODE, MAX_AGGREGATE_REGION_CODE
    )
    metro_prices = drop_null_rows(area_prices, "efpg_code").filter(is_metro)
    quantiles = approximate_quantiles(
        metro_prices,
        ["efpg_code", "month_date"],
        "mean_unit_value",
        SPREAD_QUANTILES,
        accuracy,
    )
    return quantiles.withColumnRenamed("count", "area_count")


def fill_missing_area_prices(area_prices: DataFrame) -> DataFrame:
    """Impute missing months within each regional series from the same category in other regions.

    The log price is modelled as a region effect plus a month effect (Summers, 1973).
    """
    log_prices = usable_prices(area_prices).select(
        *AREA_MONTH_KEY, F.log(F.col("mean_unit_value").cast("double")).alias("value")
    )
    return estimate_gaps(log_prices, panel="efpg_code", member="region_code").select(
        *AREA_MONTH_KEY, F.exp("estimate").alias("estimated_unit_value")
    )
