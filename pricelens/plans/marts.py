"""Analytics marts: prices, nutrient profiles, and nutrients per dollar."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.arithmetic import per_dollar
from pricelens.functions.payloads import (
    json_decimal,
    json_scalar,
    parse_array,
    text_fields,
)
from pricelens.operators.frames import compute_once, drop_null_rows
from pricelens.operators.joins import (
    broadcast_if_small,
    fan_out_join,
    outer_join_versions,
)
from pricelens.operators.quantiles import MEDIAN, approximate_quantiles, exact_quantiles
from pricelens.runtime import materialize
from pricelens.tables import (
    AREA_MONTH_KEY,
    SUPPLEMENTAL_INDEX_COLUMNS,
    CATEGORY_NUTRIENT_KEY,
    DIM_NUTRITION,
    FCT_BLS_PRICES,
    FCT_FMAP_PRICES,
    FCT_NUTRITION_PER_DOLLAR,
    NUTRIENT_KEY,
    REGION_MONTH_KEY,
)

# Data types of generic foods, whose amounts are per 100 g. Branded foods are excluded.
GENERIC_DATA_TYPES = ("Foundation", "SR Legacy")
GENERIC_DATA_TYPE_PREFIX = "Survey"


def fct_bls_prices(staged_prices: DataFrame) -> DataFrame:
    """Build the fact table of current retail prices."""
    return staged_prices.select(*FCT_BLS_PRICES.columns)


def fct_fmap_prices(prices: DataFrame, indexes: DataFrame) -> DataFrame:
    """Left join regional prices to the supplemental indexes, which are null where unmatched."""
    supplemental_indexes = indexes.select(*AREA_MONTH_KEY, *SUPPLEMENTAL_INDEX_COLUMNS)
    return prices.join(supplemental_indexes, list(AREA_MONTH_KEY), "left").select(
        *FCT_FMAP_PRICES.columns
    )


def filter_generic_foods(foods: DataFrame) -> DataFrame:
    """Keep the foods used in category profiles: generic foods with a non-null category."""
    data_type = F.col("data_type")
    is_generic = data_type.isin(*GENERIC_DATA_TYPES) | data_type.startswith(
        GENERIC_DATA_TYPE_PREFIX
    )
    return foods.filter(is_generic & F.col("food_category").isNotNull())


def unnest_nutrients(foods: DataFrame) -> DataFrame:
    """Explode nutrient arrays, keeping entries with a nutrient number and a parseable value."""
    fields = text_fields(["nutrientNumber", "nutrientName", "unitName", "value"])
    entries = foods.select(
        "fdc_id", "food_category", F.inline(parse_array("food_nutrients", fields))
    )
    parsed = compute_once(entries, amount_per_100g=json_decimal("value")).select(
        "fdc_id",
        "food_category",
        json_scalar("nutrientNumber").alias("nutrient_number"),
        json_scalar("nutrientName").alias("nutrient_name"),
        json_scalar("unitName").alias("unit"),
        "amount_per_100g",
    )
    return drop_null_rows(parsed, "nutrient_number", "amount_per_100g")


def food_nutrient_values(foods: DataFrame) -> DataFrame:
    """Deduplicate to one row per generic food, nutrient and unit, keeping the maximum amount."""
    return (
        unnest_nutrients(filter_generic_foods(foods))
        .groupBy("fdc_id", *NUTRIENT_KEY, "food_category")
        .agg(
            F.min("nutrient_name").alias("nutrient_name"),
            F.max("amount_per_100g").alias("amount_per_100g"),
            F.count("*").alias("entry_count"),
        )
    )


def dim_nutrition(foods: DataFrame) -> DataFrame:
    """Build each category's nutrient profile from exact medians over its generic foods."""
    return compute_category_medians(amount_histogram(food_nutrient_values(foods)))


def amount_histogram(nutrient_values: DataFrame) -> DataFrame:
    """Count foods by category, nutrient and amount."""
    return nutrient_values.groupBy(
        *CATEGORY_NUTRIENT_KEY, "nutrient_name", "amount_per_100g"
    ).count()


def compute_category_medians(histogram: DataFrame) -> DataFrame:
    """Compute the food count and lower median per category, nutrient and unit.

    Units are never converted. The minimum nutrient name is kept so rebuilds are deterministic.
    """
    medians = exact_quantiles(
        histogram,
        CATEGORY_NUTRIENT_KEY,
        "amount_per_100g",
        {"median": MEDIAN},
        ["nutrient_name"],
    )
    return _to_profile_schema(medians)


def dim_nutrition_approx(foods: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Build profiles with a one-pass quantile sketch; median rank error is at most n / accuracy."""
    nutrient_values = food_nutrient_values(foods)
    medians = approximate_quantiles(
        nutrient_values,
        CATEGORY_NUTRIENT_KEY,
        "amount_per_100g",
        {"median": 0.5},
        accuracy,
        ["nutrient_name"],
    )
    return _to_profile_schema(medians)


def fct_nutrition_per_dollar(
    prices: DataFrame, crosswalk: DataFrame, profile: DataFrame
) -> DataFrame:
    """Build the fact table of ranked nutrient amounts per dollar by category, region and month."""
    return compute_nutrients_per_dollar(prices, crosswalk, profile).select(
        *FCT_NUTRITION_PER_DOLLAR.columns
    )


def compute_nutrients_per_dollar(
    prices: DataFrame, crosswalk: DataFrame, profile: DataFrame
) -> DataFrame:
    """Add ranked per-dollar nutrient amounts to any DataFrame of regional prices."""
    nutrients = join_nutrient_profile(
        apply_crosswalk(prices, crosswalk), filter_mapped_categories(profile, crosswalk)
    )
    amount = per_dollar(F.col("amount_per_100g"), F.col("mean_unit_value"))
    return rank_per_dollar(nutrients.withColumn("amount_per_dollar", amount))


def compare_per_dollar(
    before: Sequence[DataFrame], after: Sequence[DataFrame]
) -> DataFrame:
    """Compare the per-dollar rows from two versions of (prices, crosswalk, profile).

    The output has the same layout as ``outer_join_versions``. Price and profile versions are
    joined before the fan-out, while they are still small, so the expanded rows need no shuffle.
    """
    table = FCT_NUTRITION_PER_DOLLAR
    versions = {"previous": before, "latest": after}
    price_cols = [
        *(c for c in table.columns if c in FCT_FMAP_PRICES.columns),
        "fdc_food_category",
    ]
    profile_cols = ("nutrient_name", "amount_per_100g")

    mapped_prices = (
        apply_crosswalk(*inputs[:2]).select(price_cols) for inputs in versions.values()
    )
    targets = F.struct(
        *(F.col(f"{version}.fdc_food_category").alias(version) for version in versions)
    )
    prices = materialize(
        outer_join_versions(*mapped_prices, AREA_MONTH_KEY).withColumn(
            "targets", targets
        )
    )
    category_pairs = (
        prices.select("targets")
        .distinct()
        .withColumn("move", F.monotonically_increasing_id())
    )
    category_pairs = broadcast_if_small(materialize(category_pairs))
    profiles = (
        profile.join(
            category_pairs, F.col("food_category") == F.col(f"targets.{version}")
        ).select("move", *NUTRIENT_KEY, *profile_cols)
        for version, (_, _, profile) in versions.items()
    )
    nutrients = outer_join_versions(*profiles, ("move", *NUTRIENT_KEY))
    nutrients = materialize(
        nutrients.withColumnsRenamed({v: f"{v}_nutrient" for v in versions})
    )
    joined = fan_out_join(
        prices.join(category_pairs, "targets"), nutrients, "move", REGION_MONTH_KEY
    )

    # Rows missing from a version have a null amount, so they rank last and don't shift other ranks.
    for version in versions:
        amount = F.col(f"{version}_nutrient.amount_per_100g")
        price = F.col(f"{version}.mean_unit_value")
        joined = joined.withColumn(f"{version}_amount", per_dollar(amount, price))
        joined = rank_per_dollar(joined, f"{version}_amount", f"{version}_rank")

    def build_version_struct(version: str) -> Column:
        source_cols = {name: f"{version}.{name}" for name in price_cols}
        source_cols |= {name: f"{version}_nutrient.{name}" for name in profile_cols}
        source_cols |= {
            "amount_per_dollar": f"{version}_amount",
            "nutrient_rank": f"{version}_rank",
        }
        fields = (
            F.col(source_cols[c]).alias(c) for c in table.columns if c not in table.key
        )
        return F.when(F.isnotnull(f"{version}_nutrient"), F.struct(*fields)).alias(
            version
        )

    return joined.select(*table.key, *map(build_version_struct, versions))


def select_crosswalk_pairs(crosswalk: DataFrame) -> DataFrame:
    """Select the ``efpg_code`` to ``fdc_food_category`` mapping from the crosswalk."""
    return crosswalk.select(
        F.col("fmap_efpg_code").alias("efpg_code"), "fdc_food_category"
    )


def apply_crosswalk(prices: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Join each price to its nutrition category, dropping unmapped price categories."""
    return prices.join(
        broadcast_if_small(select_crosswalk_pairs(crosswalk)), "efpg_code"
    )


def filter_mapped_categories(df: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Keep the food or profile rows whose category appears in the crosswalk."""
    mapped_categories = crosswalk.select(
        F.col("fdc_food_category").alias("food_category")
    )
    return df.join(broadcast_if_small(mapped_categories), "food_category", "left_semi")


def filter_prices_with_profile(
    prices: DataFrame, crosswalk: DataFrame, profile: DataFrame
) -> DataFrame:
    """Keep prices that map to a nutrient profile, without building the per-dollar rows."""
    profile_categories = profile.select(
        F.col("food_category").alias("fdc_food_category")
    ).distinct()
    matched_codes = select_crosswalk_pairs(crosswalk).join(
        profile_categories, "fdc_food_category", "left_semi"
    )
    return prices.join(matched_codes, "efpg_code", "left_semi")


def filter_profile_with_prices(
    prices: DataFrame, crosswalk: DataFrame, profile: DataFrame
) -> DataFrame:
    """Keep profile rows that map to a price, without building the per-dollar rows."""
    price_codes = prices.select(F.col("efpg_code").alias("fmap_efpg_code")).distinct()
    return filter_mapped_categories(
        profile, crosswalk.join(price_codes, "fmap_efpg_code", "left_semi")
    )


def join_nutrient_profile(mapped_prices: DataFrame, profile: DataFrame) -> DataFrame:
    """Join each price to every profile row of its category, partitioned by region and month."""
    keyed_profile = profile.withColumnRenamed("food_category", "fdc_food_category")
    return fan_out_join(
        mapped_prices, keyed_profile, "fdc_food_category", REGION_MONTH_KEY
    )


def rank_per_dollar(
    amounts: DataFrame,
    amount_col: str = "amount_per_dollar",
    rank_col: str = "nutrient_rank",
) -> DataFrame:
    """Rank the categories within each nutrient, region and month; ties share a rank.

    A window partition has at most one row per crosswalk entry. The window sorts by nutrient key
    first, which leaves the rows in the sort order required by the stored table.
    """
    rank_window = Window.partitionBy(*NUTRIENT_KEY, *REGION_MONTH_KEY).orderBy(
        F.desc_nulls_last(amount_col)
    )
    return amounts.withColumn(rank_col, F.rank().over(rank_window).cast("long"))


def _to_profile_schema(medians: DataFrame) -> DataFrame:
    renamed = medians.withColumnsRenamed(
        {"count": "n_foods", "median": "amount_per_100g"}
    )
    return renamed.select(*DIM_NUTRITION.columns)
