"""Dashboard serving layer: filter options, price trends, inflation and top-N rankings."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.arithmetic import percent_change
from pricelens.functions.casts import safe_float
from pricelens.functions.dates import month_label
from pricelens.functions.text import nutrient_label
from pricelens.operators.frames import drop_null_rows, union_all
from pricelens.operators.latest import top_per_group
from pricelens.operators.ranking import rank_values
from pricelens.runtime import materialize
from pricelens.tables import AREA_MONTH_KEY, NUTRIENT_KEY


class Nutrient(NamedTuple):
    """A nutrient number and its reporting unit, both matched as exact strings."""

    number: str
    unit: str

    def matches(self) -> Column:
        return (F.col("nutrient_number") == self.number) & (F.col("unit") == self.unit)


PROTEIN = Nutrient("203", "G")

# A region is national if its normalised name contains this keyword or equals one of these names.
NATIONAL_KEYWORD = "nation"
NATIONAL_NAMES = ("us", "u.s.", "united states")

DEFAULT_SELECTION_SIZE = 5
WINDOW_YEARS = 4
YEAR_LAG = 12

_DIMENSION_COLUMNS = (
    "efpg_code",
    "efpg_name",
    "region_code",
    "region_name",
    "month_date",
)


def project_for_serving(
    df: DataFrame,
    *columns: str,
    names: Mapping[str, str] | None = None,
    floats: Collection[str] = (),
) -> DataFrame:
    """Select columns, rename them using ``names`` and cast decimals to floats for charting.

    Columns listed in ``floats``, by original name or alias, are also cast to floats, with
    non-numeric strings becoming null. Entries that match no selected column are ignored.
    """
    dtypes = dict(df.dtypes)

    def project_column(column: str) -> Column:
        alias = (names or {}).get(column, column)
        dtype = dtypes.get(column, "")
        if (
            column not in floats
            and alias not in floats
            and not dtype.startswith("decimal")
        ):
            return F.col(column).alias(alias)
        float_col = (
            safe_float(f"`{column}`")
            if dtype == "string"
            else F.col(column).cast("double")
        )
        return float_col.alias(alias)

    return df.select(*map(project_column, columns))


def build_observation_extract(raw: DataFrame) -> DataFrame:
    """Return the raw retail observations, including annual averages, with prices as floats."""
    return project_for_serving(
        raw,
        *("source_file", "series_id", "year", "period", "value", "loaded_at"),
        names={"year": "price_year", "period": "price_period", "value": "price_usd"},
        floats=["value"],
    )


def build_price_extract(area_prices: DataFrame) -> DataFrame:
    """Select the regional price columns that a dashboard needs."""
    return project_for_serving(
        area_prices, *_DIMENSION_COLUMNS, "mean_unit_value", "price_index_geks"
    )


def get_price_trend_by_category(
    area_prices: DataFrame,
    region: str | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Return monthly prices for several categories in one region.

    Defaults to the national region and the first five categories.
    """
    if region is None:
        region = get_default_region(area_prices)
    if categories is None:
        categories = _collect_default_names(
            area_prices, "efpg_name", DEFAULT_SELECTION_SIZE
        )
    return _select_price_trend(area_prices, [region], categories)


def get_price_trend_by_region(
    area_prices: DataFrame,
    category: str | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Return monthly prices for one category across several regions.

    Defaults to the first category and its first five regions, prioritising the national region.
    """
    categories = (
        _collect_default_names(area_prices, "efpg_name", 1)
        if category is None
        else [category]
    )
    if regions is None:
        category_prices = area_prices.filter(F.col("efpg_name").isin(categories))
        is_default = F.col("region_name") == F.lit(get_default_region(area_prices))
        regions = _collect_default_names(
            category_prices, "region_name", DEFAULT_SELECTION_SIZE, is_default
        )
    return _select_price_trend(area_prices, regions, categories)


def get_default_region(area_prices: DataFrame) -> str | None:
    """Return the first national region by name, falling back to the first region."""
    name = F.col("region_name")
    is_national = name.contains(NATIONAL_KEYWORD) | name.isin(*NATIONAL_NAMES)
    return next(
        iter(_collect_default_names(area_prices, "region_name", 1, is_national)), None
    )


def month_over_month() -> Column:
    """Return the percent change from the series' previous row, even across missing months."""
    return _lagged_percent_change(1)


def year_over_year() -> Column:
    """Return the percent change from twelve rows earlier, even across missing months."""
    return _lagged_percent_change(YEAR_LAG)


def series_inflation(prices: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year changes for every dated retail price."""
    valid_prices = drop_null_rows(prices, "series_id", "month_date")
    projected = project_for_serving(
        valid_prices, "series_id", "month_date", "item_label", "unit", "price_usd"
    )
    return projected.withColumns(
        {"mom_pct": month_over_month(), "yoy_pct": year_over_year()}
    )


def sort_by_series_and_month(df: DataFrame) -> DataFrame:
    """Order a final result by series, then month."""
    return df.orderBy("series_id", "month_date")


def select_series(df: DataFrame, item_labels: Sequence[str] | None = None) -> DataFrame:
    """Filter to the given item labels, or to all labelled series by default."""
    label = F.col("item_label")
    return df.filter(
        label.isNotNull() if item_labels is None else label.isin(list(item_labels))
    )


def latest_month_snapshot(
    prices: DataFrame, item_labels: Sequence[str] | None = None
) -> DataFrame:
    """Return prices and inflation for the latest month across the selected items."""
    latest_rows = materialize(
        get_latest_per_series(series_inflation(select_series(prices, item_labels)))
    )
    latest_month = latest_rows.agg(F.max("month_date").alias("newest_month"))
    return latest_rows.join(
        latest_month, F.col("month_date") == F.col("newest_month"), "left_semi"
    )


def get_latest_per_series(df: DataFrame) -> DataFrame:
    """Return the latest row per series, reusing the sort order of the inflation windows."""
    next_month = F.lead("month_date").over(
        Window.partitionBy("series_id").orderBy("month_date")
    )
    return (
        df.withColumn("is_last", next_month.isNull()).filter("is_last").drop("is_last")
    )


def get_recent_prices(
    prices: DataFrame, as_of_year: int, item_labels: Sequence[str] | None = None
) -> DataFrame:
    """Return the selected items' prices for the four calendar years ending with ``as_of_year``."""
    in_window = F.col("year").between(as_of_year - WINDOW_YEARS + 1, as_of_year)
    return select_series(prices.filter(in_window), item_labels).select(
        "series_id", "month_date", "item_label", "unit", "price_usd", "is_latest"
    )


def get_dimension_values(area_prices: DataFrame, priced_items: DataFrame) -> DataFrame:
    """Return the region, category, month and item filter options with their sort positions."""

    def unpivot_dimensions(df: DataFrame, **dimensions: str) -> DataFrame:
        renamed = df.select(
            *(F.col(c).cast("string").alias(d) for d, c in dimensions.items())
        )
        return renamed.unpivot([], list(dimensions), "dimension", "dimension_value")

    unpivoted = unpivot_dimensions(
        area_prices, region="region_name", category="efpg_name", month="month_date"
    ).union(unpivot_dimensions(priced_items, item="item_label"))
    ranked = rank_values(
        drop_null_rows(unpivoted, "dimension_value"),
        "dimension_value",
        ["dimension"],
        dense=True,
    )
    value = F.col("dimension_value")
    label = F.when(F.col("dimension") == "month", month_label(value.try_cast("date")))
    return ranked.select(
        "dimension",
        "dimension_value",
        F.col("rank").alias("sort_position"),
        label.otherwise(value).alias("display_label"),
    )


def get_date_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the first and last month of each table, with a date range caption."""
    first_month = F.min("month_date")
    last_month = F.max("month_date")
    caption = F.concat(
        month_label(first_month), F.lit(" \N{EN DASH} "), month_label(last_month)
    )
    return union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            first_month.alias("first_month"),
            last_month.alias("last_month"),
            caption.alias("caption"),
        )
        for name, df in tables.items()
    )


def get_nutrient_options(
    nutrients: DataFrame, default: Nutrient = PROTEIN
) -> DataFrame:
    """Return a profile or per-dollar table's distinct nutrients, labelled and sorted by name."""
    label = nutrient_label(
        F.col("nutrient_name"), F.col("nutrient_number"), F.col("unit")
    )
    is_default = F.coalesce(default.matches(), F.lit(False))
    return (
        nutrients.select("nutrient_number", "nutrient_name", "unit")
        .distinct()
        .withColumns({"display_label": label, "is_default": is_default})
        .orderBy("nutrient_name", *NUTRIENT_KEY)
    )


def filter_by_nutrient(
    per_dollar: DataFrame, nutrient: Nutrient = PROTEIN
) -> DataFrame:
    """Return one nutrient's per-dollar metrics for every region and month."""
    return project_for_serving(
        per_dollar.filter(nutrient.matches()),
        *_DIMENSION_COLUMNS,
        "fdc_food_category",
        "nutrient_name",
        "unit",
        "mean_unit_value",
        "amount_per_100g",
        "amount_per_dollar",
        "nutrient_rank",
    )


def get_top_categories(
    per_dollar: DataFrame,
    nutrient: Nutrient = PROTEIN,
    region: str | None = None,
    month: date | None = None,
    count: int = 10,
) -> DataFrame:
    """Return the top ``count`` categories per region by nutrient amount per dollar.

    Defaults to all regions, using the latest month available for each.
    """
    filtered = per_dollar.filter(nutrient.matches() & (F.col("region_name") != ""))
    if region is not None:
        filtered = filtered.filter(F.col("region_name") == region)
    if month is not None:
        filtered = filtered.filter(F.col("month_date") == month)
    # Sort by month first so a single top-k finds both the latest month and its top categories.
    sort_order = [
        F.desc("month_date"),
        F.desc_nulls_last("amount_per_dollar"),
        F.asc("efpg_code"),
        F.asc_nulls_last("region_code"),
    ]
    top_categories = (
        top_per_group(filtered, ["region_name"], sort_order, count)
        .withColumn(
            "latest_month", F.max("month_date").over(Window.partitionBy("region_name"))
        )
        .filter("month_date = latest_month AND amount_per_dollar IS NOT NULL")
    )
    return project_for_serving(
        top_categories,
        "region_name",
        "place",
        "month_date",
        "efpg_code",
        "efpg_name",
        "fdc_food_category",
        "mean_unit_value",
        "amount_per_100g",
        "amount_per_dollar",
    )


def get_top_ranked_per_group(per_dollar: DataFrame, max_rank: int = 5) -> DataFrame:
    """Return the best-value categories per nutrient, region and month, including ties."""
    return per_dollar.filter(F.col("nutrient_rank") <= max_rank).select(
        *AREA_MONTH_KEY,
        *NUTRIENT_KEY,
        "efpg_name",
        "region_name",
        "amount_per_dollar",
        "nutrient_rank",
    )


def _lagged_percent_change(offset: int) -> Column:
    series_window = Window.partitionBy("series_id").orderBy("month_date")
    return percent_change(
        F.col("price_usd"), F.lag("price_usd", offset).over(series_window)
    )


def _collect_default_names(
    df: DataFrame, column: str, count: int, *preferred: Column
) -> list[str]:
    """Collect up to ``count`` distinct non-empty names, sorted with ``preferred`` matches first."""
    names = df.select(column).filter(F.col(column) != "").distinct()
    ordered = names.orderBy(*(condition.desc() for condition in preferred), column)
    return [name for (name,) in ordered.take(count)]


def _select_price_trend(
    df: DataFrame, regions: Sequence, categories: Sequence
) -> DataFrame:
    is_selected = F.col("region_name").isin(list(regions)) & F.col("efpg_name").isin(
        list(categories)
    )
    return project_for_serving(
        df.filter(is_selected), *_DIMENSION_COLUMNS, "mean_unit_value"
    )
