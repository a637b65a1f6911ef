"""Table definitions: layers, schemas, keys and physical layout."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pricelens.functions.casts import AMOUNT_TYPE
from pricelens.operators.sizing import read_dense_parquet


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a warehouse table.

    ``key`` uniquely identifies a row, with nulls treated as equal. Files are sorted by
    ``cluster_by`` to enable data skipping on those columns. A ``dense`` table takes only a few
    bytes per row, so its input splits are sized by row count.
    """

    name: str
    layer: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    dense: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def scan(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a directory of Parquet files using the table's schema."""
        if self.dense:
            return read_dense_parquet(spark, self.ddl, path)
        return spark.read.schema(self.ddl).parquet(path)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(f"cast({c} AS {dtype}) {c}" for c, dtype in self.columns.items())
        )


SERIES_MONTH_KEY = ("series_id", "year", "month_num")
AREA_SERIES_KEY = ("efpg_code", "region_code")
AREA_MONTH_KEY = (*AREA_SERIES_KEY, "month_date")
REGION_MONTH_KEY = ("region_code", "month_date")
NUTRIENT_KEY = ("nutrient_number", "unit")
CATEGORY_NUTRIENT_KEY = ("food_category", *NUTRIENT_KEY)

RAW_NUTRITION = Table(
    "raw_nutrition",
    "raw",
    {
        "source_file": "string",
        "fdc_id": "bigint",
        "raw_json": "string",
        "loaded_at": "timestamp",
    },
)

RAW_PRICES_BLS = Table(
    "raw_prices_bls",
    "raw",
    {
        "source_file": "string",
        "series_id": "string",
        "year": "string",
        "period": "string",
        "period_name": "string",
        "value": "string",
        "latest": "string",
        "footnotes": "string",
        "loaded_at": "timestamp",
    },
    dense=True,
)

RAW_PRICES_FMAP = Table(
    "raw_prices_fmap",
    "raw",
    {
        "source_file": "string",
        "sheet_name": "string",
        "row_index": "bigint",
        "raw_json": "string",
        "loaded_at": "timestamp",
    },
)

RAW_TABLES = (RAW_NUTRITION, RAW_PRICES_BLS, RAW_PRICES_FMAP)

CATEGORY_CROSSWALK = Table(
    "category_crosswalk",
    "analytics",
    {
        "fmap_efpg_name": "string",
        "fmap_efpg_code": "bigint",
        "fdc_food_category": "string",
        "notes": "string",
    },
    key=("fmap_efpg_code",),
)

BLS_SERIES_ITEMS = Table(
    "bls_series_items",
    "analytics",
    {"series_id": "string", "item_label": "string", "unit": "string"},
    key=("series_id",),
)

LOOKUPS = (CATEGORY_CROSSWALK, BLS_SERIES_ITEMS)

# Raw records for each lookup table, with the source file for lineage.
RAW_LOOKUPS = {
    lookup: Table(
        f"raw_{lookup.name}", "raw", {"source_file": "string", **lookup.columns}
    )
    for lookup in LOOKUPS
}

FCT_BLS_PRICES = Table(
    "fct_bls_prices",
    "analytics",
    {
        **BLS_SERIES_ITEMS.columns,
        "year": "bigint",
        "month_num": "bigint",
        "month_date": "date",
        "price_usd": AMOUNT_TYPE,
        "is_latest": "boolean",
    },
    key=SERIES_MONTH_KEY,
    dense=True,
)

_AREA_MONTH_COLUMNS = {
    "efpg_code": "bigint",
    "region_code": "bigint",
    "month_date": "date",
}
_AREA_PRICE_COLUMNS = {
    "efpg_code": "bigint",
    "efpg_name": "string",
    "region_code": "bigint",
    "region_name": "string",
    "year": "bigint",
    "month_num": "bigint",
    "month_date": "date",
    "mean_unit_value": AMOUNT_TYPE,
}

# Supplemental indexes stored in the regional price table alongside the main workbook's index.
SUPPLEMENTAL_INDEX_COLUMNS = (
    "price_index_laspeyres",
    "price_index_paasche",
    "price_index_tornqvist",
    "price_index_fisher_ideal",
    "price_index_ccd",
)

FCT_FMAP_PRICES = Table(
    "fct_fmap_prices",
    "analytics",
    {
        **_AREA_PRICE_COLUMNS,
        "unit_value_check": AMOUNT_TYPE,
        "price_index_geks": AMOUNT_TYPE,
        "number_stores": "bigint",
        **dict.fromkeys(SUPPLEMENTAL_INDEX_COLUMNS, AMOUNT_TYPE),
    },
    key=AREA_MONTH_KEY,
)

DIM_NUTRITION = Table(
    "dim_nutrition",
    "analytics",
    {
        "food_category": "string",
        "nutrient_number": "string",
        "nutrient_name": "string",
        "unit": "string",
        "n_foods": "bigint",
        "amount_per_100g": AMOUNT_TYPE,
    },
    key=CATEGORY_NUTRIENT_KEY,
)

FCT_NUTRITION_PER_DOLLAR = Table(
    "fct_nutrition_per_dollar",
    "analytics",
    {
        **_AREA_PRICE_COLUMNS,
        "fdc_food_category": "string",
        "nutrient_number": "string",
        "nutrient_name": "string",
        "unit": "string",
        "amount_per_100g": AMOUNT_TYPE,
        "amount_per_dollar": AMOUNT_TYPE,
        "nutrient_rank": "bigint",
    },
    key=(*AREA_MONTH_KEY, *NUTRIENT_KEY),
    cluster_by=("nutrient_number",),
)

FCT_BLS_FORECAST = Table(
    "fct_bls_forecast",
    "forecast",
    {
        **BLS_SERIES_ITEMS.columns,
        "forecast_month": "date",
        "forecast_price_usd": "double",
        "last_actual_month": "date",
        "last_actual_price_usd": "double",
        "pct_change_vs_last": "double",
        "model": "string",
        "mape_backtest": "double",
        "naive_mape_backtest": "double",
        "n_backtest_points": "bigint",
        "n_train_months": "bigint",
        "generated_at": "timestamp",
    },
    key=("series_id",),
)

CLEAN_FOODS = Table(
    "clean_foods",
    "analytics",
    {
        "fdc_id": "bigint",
        "description": "string",
        "data_type": "string",
        "food_category": "string",
        "food_nutrients": "string",
    },
    key=("fdc_id",),
)

# All supplemental indexes ingested so far, including those with no matching price yet.
KNOWN_PRICE_INDEXES = Table(
    "known_price_indexes",
    "state",
    {
        **_AREA_MONTH_COLUMNS,
        **dict.fromkeys(SUPPLEMENTAL_INDEX_COLUMNS, AMOUNT_TYPE),
    },
    key=AREA_MONTH_KEY,
)

QUALITY_REPORT = Table(
    "quality_report",
    "audit",
    {
        "table_name": "string",
        "check_kind": "string",
        "column_names": "string",
        "failures": "bigint",
        "passed": "boolean",
        "checked_rows": "bigint",
    },
    key=("table_name", "check_kind", "column_names"),
)

QUARANTINE = Table(
    "quarantine",
    "audit",
    {
        "source": "string",
        "source_file": "string",
        "content": "binary",
        "reason": "string",
    },
    key=("source", "source_file"),
)

# Streaming output tables and their supporting state tables.

LIVE_SERIES_INFLATION = Table(
    "series_inflation",
    "live",
    {
        "series_id": "string",
        "month_date": "date",
        "item_label": "string",
        "unit": "string",
        "price_usd": "double",
        "mom_pct": "double",
        "yoy_pct": "double",
        "recent_months": (
            "array<struct<month_date date, loaded_at timestamp, source_file string, "
            f"price_usd {AMOUNT_TYPE}, is_latest boolean>>"
        ),
    },
    key=("series_id",),
)

LIVE_NUTRIENT_PROFILE = Table(
    "nutrient_profile", "live", DIM_NUTRITION.columns, key=CATEGORY_NUTRIENT_KEY
)

LIVE_NUTRITION_PER_DOLLAR = Table(
    "nutrition_per_dollar",
    "live",
    {
        **_AREA_MONTH_COLUMNS,
        "nutrient_number": "string",
        "unit": "string",
        "mean_unit_value": AMOUNT_TYPE,
        "amount_per_dollar": AMOUNT_TYPE,
        "nutrient_rank": "bigint",
    },
    key=FCT_NUTRITION_PER_DOLLAR.key,
    cluster_by=("nutrient_number",),
)

LIVE_LOAD_COUNTS = Table(
    "load_counts",
    "live",
    {
        "load_date": "date",
        "row_count": "bigint",
        "non_monthly_rows": "bigint",
        "unpriced_rows": "bigint",
        "negative_rows": "bigint",
        "unlabelled_rows": "bigint",
    },
    key=("load_date",),
)

# The payload is stored only as a tiebreaker for duplicate records in the same file and load.
LATEST_FOODS = Table("winning_foods", "state", RAW_NUTRITION.columns, key=("fdc_id",))

FOOD_AMOUNTS = Table(
    "food_amounts",
    "state",
    {
        "fdc_id": "bigint",
        **dict.fromkeys((*CATEGORY_NUTRIENT_KEY, "nutrient_name"), "string"),
        "amount_per_100g": AMOUNT_TYPE,
    },
    key=("fdc_id", *CATEGORY_NUTRIENT_KEY),
    cluster_by=("food_category",),
)

LATEST_AREA_PRICES = Table(
    "winning_area_prices",
    "state",
    {
        **_AREA_MONTH_COLUMNS,
        "mean_unit_value": AMOUNT_TYPE,
        "loaded_at": "timestamp",
        "source_file": "string",
        "row_index": "bigint",
    },
    key=AREA_MONTH_KEY,
)
