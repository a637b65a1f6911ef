"""Data quality checks for the lookup tables, staging views and analytics tables."""

from pricelens.operators.checks import ForeignKey, TableChecks
from pricelens.tables import AREA_MONTH_KEY, CATEGORY_NUTRIENT_KEY, NUTRIENT_KEY

REQUIRED_PRICE_COLUMNS = (*AREA_MONTH_KEY, "mean_unit_value")

_SERIES_DATE_KEY = ("series_id", "month_date")

CROSSWALK_CHECKS = TableChecks(
    "category_crosswalk",
    key=("fmap_efpg_code",),
    not_null=("fmap_efpg_code", "fdc_food_category"),
)

RETAIL_PRICE_CHECKS = TableChecks(
    "fct_bls_prices",
    key=_SERIES_DATE_KEY,
    not_null=(*_SERIES_DATE_KEY, "price_usd"),
    minimum={"price_usd": 0},
)

LOOKUP_CHECKS = (
    CROSSWALK_CHECKS,
    TableChecks("bls_series_items", key=("series_id",), not_null=("series_id",)),
)

STAGING_CHECKS = (
    *LOOKUP_CHECKS,
    TableChecks("stg_nutrition", key=("fdc_id",), not_null=("fdc_id",)),
    TableChecks(
        "stg_prices_bls",
        key=_SERIES_DATE_KEY,
        not_null=_SERIES_DATE_KEY,
        minimum={"price_usd": 0},
        foreign_key=ForeignKey("series_id", "bls_series_items", "series_id"),
    ),
    TableChecks(
        "stg_prices_fmap",
        key=AREA_MONTH_KEY,
        not_null=REQUIRED_PRICE_COLUMNS,
        minimum={"mean_unit_value": 0},
    ),
    TableChecks(
        "stg_fmap_price_index", key=AREA_MONTH_KEY, not_null=("efpg_code", "month_date")
    ),
)

ANALYTICS_CHECKS = (
    TableChecks(
        "fct_fmap_prices",
        key=AREA_MONTH_KEY,
        not_null=REQUIRED_PRICE_COLUMNS,
        minimum={"mean_unit_value": 0},
    ),
    RETAIL_PRICE_CHECKS,
    TableChecks(
        "dim_nutrition",
        key=CATEGORY_NUTRIENT_KEY,
        not_null=(*CATEGORY_NUTRIENT_KEY, "amount_per_100g"),
        minimum={"n_foods": 1, "amount_per_100g": 0},
    ),
    TableChecks(
        "fct_nutrition_per_dollar",
        key=(*AREA_MONTH_KEY, *NUTRIENT_KEY),
        not_null=(*AREA_MONTH_KEY, *NUTRIENT_KEY),
        minimum={"amount_per_dollar": 0},
        foreign_key=ForeignKey("efpg_code", "category_crosswalk", "fmap_efpg_code"),
    ),
)

ALL_CHECKS = STAGING_CHECKS + ANALYTICS_CHECKS
