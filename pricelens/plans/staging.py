"""Staging models that parse, cast and deduplicate raw rows.

Sources resend and revise earlier records, and files may load late or twice. Each model therefore
drops invalid rows before keeping the most recently loaded version per key, so that a newer
unparseable price does not replace an older valid one.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.arithmetic import implied_unit_value
from pricelens.functions.casts import safe_decimal, safe_boolean, safe_integer
from pricelens.functions.dates import is_monthly_period, month_key, period_month
from pricelens.functions.payloads import (
    json_decimal,
    json_integer,
    json_scalar,
    json_subtree,
    parse_object,
    text_fields,
)
from pricelens.functions.text import blank_to_null, normalize_label, sentinels_to_null
from pricelens.operators.frames import compute_once, drop_null_rows
from pricelens.operators.joins import broadcast_if_small, fits_broadcast
from pricelens.operators.latest import keep_latest
from pricelens.operators.sizing import repartition_by_row_count
from pricelens.tables import (
    AREA_MONTH_KEY,
    BLS_SERIES_ITEMS,
    FCT_BLS_PRICES,
    SERIES_MONTH_KEY,
)

# Deduplication keeps the version that sorts highest by these columns.
FOOD_VERSION_COLUMNS = ("loaded_at", "source_file", "raw_json")
OBSERVATION_VERSION_COLUMNS = ("loaded_at", "source_file", "price_usd", "is_latest")
WORKSHEET_VERSION_COLUMNS = ("loaded_at", "source_file", "row_index")

# Normalised category labels that mean "no category".
UNCATEGORIZED_VALUES = ("", "not included in a food category", "not in a food category")

DATA_SHEET = "Data"
INDEX_WORKBOOK_KEYWORD = "supplemental"

FieldMapping = Mapping[str, tuple[str, Callable[[str], Column]]]

# Map each staged column to its source worksheet header and cell parser.
KEY_FIELDS: FieldMapping = {
    "efpg_code": ("EFPG_code", json_integer),
    "region_code": ("Metroregion_code", json_integer),
    "year": ("Year", json_integer),
    "month_num": ("Month", json_integer),
}
PRICE_FIELDS: FieldMapping = {
    "efpg_name": ("EFPG_name", json_scalar),
    "region_name": ("Metroregion_name", json_scalar),
    "mean_unit_value": ("Unit_value_mean_wtd", json_decimal),
    "purchase_dollars": ("Purchase_dollars_wtd", json_decimal),
    "purchase_grams": ("Purchase_grams_wtd", json_decimal),
    "price_index_geks": ("Price_index_GEKS", json_decimal),
    "number_stores": ("Number_stores", json_integer),
}
INDEX_FIELDS: FieldMapping = {
    "price_index_laspeyres": ("Price_index_Laspeyres", json_decimal),
    "price_index_paasche": ("Price_index_Paasche", json_decimal),
    "price_index_tornqvist": ("Price_index_Tornqvist", json_decimal),
    "price_index_fisher_ideal": ("Price_index_Fisher_Ideal", json_decimal),
    "price_index_geks_supp": ("Price_index_GEKS", json_decimal),
    "price_index_ccd": ("Price_index_CCD", json_decimal),
}


def stg_nutrition(raw: DataFrame) -> DataFrame:
    """Return one cleaned row per food id, parsing only the latest version of each food."""
    return clean_foods(keep_latest(raw, ["fdc_id"], FOOD_VERSION_COLUMNS))


def clean_foods(raw: DataFrame) -> DataFrame:
    """Parse raw foods into typed columns and normalise the category for use as a join key."""
    fields = text_fields(["description", "dataType", "foodCategory", "foodNutrients"])
    category = normalize_label(json_scalar("food.foodCategory"))
    nutrients = json_subtree("food.foodNutrients", "raw_json", "$.foodNutrients")
    parsed = compute_once(raw, food=parse_object("raw_json", fields))
    return parsed.select(
        "fdc_id",
        blank_to_null(json_scalar("food.description")).alias("description"),
        blank_to_null(json_scalar("food.dataType")).alias("data_type"),
        sentinels_to_null(category, UNCATEGORIZED_VALUES).alias("food_category"),
        nutrients.alias("food_nutrients"),
    )


def stg_prices_bls(
    raw: DataFrame, series_items: DataFrame, by_series: bool = False
) -> DataFrame:
    """Return one labelled retail price per series and month.

    Uses ``deduplicate_and_partition_by_series`` if ``by_series`` is set or the label lookup is
    too large to broadcast.
    """
    prices = (
        deduplicate_and_partition_by_series(raw)
        if by_series or not fits_broadcast(series_items)
        else deduplicate_series_prices(raw)
    )
    return join_series_labels(prices, series_items).select(*FCT_BLS_PRICES.columns)


def deduplicate_series_prices(raw: DataFrame) -> DataFrame:
    """Return the latest price per series and month, retaining the version columns.

    One file split can hold millions of observations, so they are repartitioned before sorting.
    Sizing the partitions triggers a count, so ``raw`` should be materialised.
    """
    versions = repartition_by_row_count(
        retail_price_versions(raw), raw.count(), *SERIES_MONTH_KEY
    )
    # Sort by a hash first: Spark's fast prefix comparison uses the first eight bytes of the
    # first sort key, and most series ids share those bytes.
    versions = versions.withColumn("lead", F.xxhash64(*SERIES_MONTH_KEY))
    return keep_latest(
        versions, ["lead", *SERIES_MONTH_KEY], OBSERVATION_VERSION_COLUMNS
    ).drop("lead")


def deduplicate_and_partition_by_series(raw: DataFrame) -> DataFrame:
    """Deduplicate prices and repartition by series, scaling the partition count with the input.

    Windows, aggregations and joins on ``series_id`` reuse this partitioning, regardless of the
    session's shuffle partition count. Deduplicating first limits skew, because each series then
    has at most one row per month.
    """
    return repartition_by_row_count(
        deduplicate_series_prices(raw), raw.count(), "series_id"
    )


def retail_price_versions(raw: DataFrame) -> DataFrame:
    """Return typed monthly observations with a parseable price, including all revisions."""
    parsed = compute_once(filter_monthly_periods(raw), price_usd=safe_decimal("value"))
    typed = drop_null_rows(parsed, "price_usd").select(
        "series_id",
        safe_integer("year").alias("year"),
        period_month("period").alias("month_num"),
        "price_usd",
        safe_boolean("latest").alias("is_latest"),
        "loaded_at",
        "source_file",
    )
    return _with_month_date(typed)


def filter_monthly_periods(raw: DataFrame) -> DataFrame:
    """Drop annual averages and any other period that is not a calendar month."""
    return raw.filter(is_monthly_period("period"))


def join_series_labels(df: DataFrame, series_items: DataFrame) -> DataFrame:
    """Left join each series' ``item_label`` and ``unit``; unmatched series get nulls."""
    labels = broadcast_if_small(series_items.select(*BLS_SERIES_ITEMS.columns))
    return df.join(labels, "series_id", "left")


def stg_prices_fmap(raw: DataFrame) -> DataFrame:
    """Return one published price per category, region and month from the main workbooks."""
    return deduplicate_area_purchases(raw).select(
        "efpg_code",
        normalize_label(F.col("efpg_name")).alias("efpg_name"),
        "region_code",
        normalize_label(F.col("region_name")).alias("region_name"),
        "year",
        "month_num",
        "month_date",
        "mean_unit_value",
        implied_unit_value(F.col("purchase_dollars"), F.col("purchase_grams")).alias(
            "unit_value_check"
        ),
        "price_index_geks",
        "number_stores",
    )


def deduplicate_area_purchases(raw: DataFrame) -> DataFrame:
    """Return the latest row per category, region and month, with purchase dollars and grams."""
    return keep_latest(
        area_price_versions(raw), AREA_MONTH_KEY, WORKSHEET_VERSION_COLUMNS
    )


def area_price_versions(raw: DataFrame) -> DataFrame:
    """Return typed main-workbook rows with a price, year and month, including all revisions."""
    records = parse_worksheet_fields(
        filter_workbook_rows(raw, supplemental=False), PRICE_FIELDS
    )
    return _with_month_date(
        drop_null_rows(records, "mean_unit_value", "year", "month_num")
    )


def stg_fmap_price_index(raw: DataFrame) -> DataFrame:
    """Return the six published price indexes per category, region and month."""
    records = parse_worksheet_fields(
        filter_workbook_rows(raw, supplemental=True), INDEX_FIELDS
    )
    versions = _with_month_date(drop_null_rows(records, "year", "month_num"))
    deduplicated = keep_latest(versions, AREA_MONTH_KEY, WORKSHEET_VERSION_COLUMNS)
    return deduplicated.select(*KEY_FIELDS, "month_date", *INDEX_FIELDS)


def is_data_sheet() -> Column:
    return F.col("sheet_name") == DATA_SHEET


def is_index_workbook() -> Column:
    return F.col("source_file").contains(INDEX_WORKBOOK_KEYWORD)


def filter_workbook_rows(raw: DataFrame, supplemental: bool) -> DataFrame:
    """Keep data sheet rows from the index workbooks if ``supplemental``, else the main ones."""
    workbook_filter = is_index_workbook() if supplemental else ~is_index_workbook()
    return raw.filter(is_data_sheet() & workbook_filter)


def parse_worksheet_fields(raw: DataFrame, fields: FieldMapping) -> DataFrame:
    """Parse each worksheet record into typed key columns and ``fields``, dropping the raw JSON."""
    all_fields = {**KEY_FIELDS, **fields}
    headers = text_fields(header for header, _ in all_fields.values())
    records = compute_once(raw, record=parse_object("raw_json", headers))
    typed_columns = {
        name: parse(f"record.{header}") for name, (header, parse) in all_fields.items()
    }
    return records.withColumns(typed_columns).drop("record", "raw_json")


def _with_month_date(df: DataFrame) -> DataFrame:
    return df.withColumn("month_date", month_key("year", "month_num"))
