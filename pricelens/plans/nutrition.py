"""Nutrition reports: per-dollar pivots, best-value streaks, top foods, and outliers."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.arithmetic import is_positive, per_dollar
from pricelens.functions.dates import consecutive_month_group
from pricelens.operators.frames import drop_null_rows
from pricelens.operators.joins import as_lookup, null_safe_join
from pricelens.operators.latest import top_per_group
from pricelens.operators.quantiles import exact_quantiles
from pricelens.plans.marts import (
    apply_crosswalk,
    join_nutrient_profile,
    filter_mapped_categories,
)
from pricelens.plans.serving import PROTEIN, Nutrient
from pricelens.runtime import materialize
from pricelens.tables import (
    AREA_MONTH_KEY,
    CATEGORY_NUTRIENT_KEY,
    NUTRIENT_KEY,
    REGION_MONTH_KEY,
)

# Food label nutrients, as a mapping from column prefix to nutrient number and unit.
HEADLINE_NUTRIENTS = {
    "protein_g": PROTEIN,
    "energy_kcal": Nutrient("208", "KCAL"),
    "fat_g": Nutrient("204", "G"),
    "carbs_g": Nutrient("205", "G"),
    "fiber_g": Nutrient("291", "G"),
    "calcium_mg": Nutrient("301", "MG"),
    "iron_mg": Nutrient("303", "MG"),
}

QUARTILES = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}


def pivot_nutrition_per_dollar(
    area_prices: DataFrame, crosswalk: DataFrame, profile: DataFrame
) -> DataFrame:
    """Pivot headline nutrients to per-dollar columns, with one row per category, region and month.

    The small profile table is pivoted before the join to avoid building the long-format table.
    """
    pivoted_profile = profile.groupBy("food_category").agg(
        *(
            F.max(F.when(nutrient.matches(), F.col("amount_per_100g"))).alias(name)
            for name, nutrient in HEADLINE_NUTRIENTS.items()
        )
    )
    has_protein = F.col("has_protein")
    rank_window = Window.partitionBy(*REGION_MONTH_KEY, has_protein).orderBy(
        F.desc_nulls_last("protein_g_per_dollar")
    )
    return (
        join_nutrient_profile(
            materialize(apply_crosswalk(area_prices, crosswalk)), pivoted_profile
        )
        .select(
            *AREA_MONTH_KEY,
            "mean_unit_value",
            *(
                per_dollar(F.col(name), F.col("mean_unit_value")).alias(
                    f"{name}_per_dollar"
                )
                for name in HEADLINE_NUTRIENTS
            ),
            F.col("protein_g").isNotNull().alias("has_protein"),
        )
        .withColumn(
            "protein_rank", F.when(has_protein, F.rank().over(rank_window).cast("long"))
        )
        .drop("has_protein")
    )


def find_best_value_streaks(amounts: DataFrame) -> DataFrame:
    """Find runs of consecutive months where a category is a region's cheapest nutrient source."""
    streak_key = ("region_code", *NUTRIENT_KEY, "efpg_code")
    top_ranked = drop_null_rows(amounts, "region_code", "unit").filter(
        (F.col("nutrient_rank") == 1) & (F.col("amount_per_dollar") > 0)
    )
    return (
        top_ranked.withColumn("run", consecutive_month_group(*streak_key))
        .groupBy(*streak_key, "run")
        .agg(
            F.min("month_date").alias("first_month"),
            F.max("month_date").alias("last_month"),
            F.count("*").alias("month_count"),
        )
        .drop("run")
    )


def get_top_foods_per_dollar(
    area_prices: DataFrame,
    crosswalk: DataFrame,
    nutrient_values: DataFrame,
    nutrient: Nutrient = PROTEIN,
    count: int = 10,
) -> DataFrame:
    """Return the top ``count`` foods by nutrient amount per dollar in each region and month.

    Each food is assigned the lowest price that maps to its category. Since foods in a category
    share a price, only its top ``count`` by amount can qualify, so the rest are filtered out
    before the join to prices.
    """
    amount_order = [F.desc("amount_per_100g"), F.asc("fdc_id")]
    foods = drop_null_rows(
        filter_mapped_categories(nutrient_values, crosswalk), "fdc_id"
    ).filter(nutrient.matches() & (F.col("amount_per_100g") > 0))
    candidate_foods = top_per_group(foods, ["food_category"], amount_order, count)
    valid_prices = drop_null_rows(area_prices, "region_code").filter(
        F.col("mean_unit_value") > 0
    )
    lowest_prices = top_per_group(
        apply_crosswalk(valid_prices, crosswalk),
        [*REGION_MONTH_KEY, "fdc_food_category"],
        ["mean_unit_value", "efpg_code"],
        1,
    )
    priced_foods = join_nutrient_profile(
        materialize(lowest_prices.drop("place")),
        candidate_foods.select("food_category", "fdc_id", "amount_per_100g"),
    ).withColumn(
        "amount_per_dollar",
        per_dollar(F.col("amount_per_100g"), F.col("mean_unit_value")),
    )
    top_foods = top_per_group(
        priced_foods,
        REGION_MONTH_KEY,
        [F.desc("amount_per_dollar"), *amount_order],
        count,
    )
    return top_foods.select(
        *REGION_MONTH_KEY,
        "place",
        "fdc_id",
        F.col("fdc_food_category").alias("food_category"),
        "efpg_code",
        "mean_unit_value",
        "amount_per_100g",
        "amount_per_dollar",
    )


def find_nutrient_outliers(nutrient_values: DataFrame) -> DataFrame:
    """Find amounts more than three interquartile ranges outside their category's quartiles.

    These extreme outliers (Tukey, 1977) usually indicate an incorrect unit or category.
    """
    nutrient_values = materialize(
        nutrient_values.select("fdc_id", *CATEGORY_NUTRIENT_KEY, "amount_per_100g")
    )
    quartiles = exact_quantiles(
        nutrient_values.groupBy(*CATEGORY_NUTRIENT_KEY, "amount_per_100g").count(),
        CATEGORY_NUTRIENT_KEY,
        "amount_per_100g",
        QUARTILES,
    )
    q1 = F.col("q1")
    q3 = F.col("q3")
    amount = F.col("amount_per_100g")
    below_lower_fence = is_positive(
        lambda low, high, x: low - 3 * (high - low) - x, q1, q3, amount
    )
    above_upper_fence = is_positive(
        lambda low, high, x: x - high - 3 * (high - low), q1, q3, amount
    )
    side = F.when((amount < q1) & below_lower_fence, "low").when(
        (amount > q3) & above_upper_fence, "high"
    )
    flagged = null_safe_join(
        nutrient_values, as_lookup(quartiles), CATEGORY_NUTRIENT_KEY
    ).select(
        "fdc_id",
        *NUTRIENT_KEY,
        "food_category",
        "amount_per_100g",
        *QUARTILES,
        F.col("count").alias("n_foods"),
        side.alias("side"),
    )
    return drop_null_rows(flagged, "side")
