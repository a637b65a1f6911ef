"""Maintenance reports for the crosswalk from price categories to nutrition categories."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.text import word_stems
from pricelens.operators.frames import drop_null_rows, union_all
from pricelens.operators.latest import top_per_group
from pricelens.plans.changes import differs, is_inserted
from pricelens.plans.marts import select_crosswalk_pairs, filter_generic_foods
from pricelens.runtime import materialize

# Weight of the category name in a word's match score; the rest goes to the food descriptions.
NAME_WEIGHT = 0.6


def crosswalk_coverage(
    area_prices: DataFrame, crosswalk: DataFrame, profile: DataFrame
) -> DataFrame:
    """Report which price categories the per-dollar table covers, and why others are excluded."""
    price_counts = (
        drop_null_rows(area_prices, "efpg_code")
        .groupBy("efpg_code")
        .agg(F.count("*").alias("price_rows"))
    )
    profile_counts = profile.groupBy(
        F.col("food_category").alias("fdc_food_category")
    ).agg(F.count("*").alias("nutrient_rows"), F.max("n_foods").alias("max_foods"))
    count_cols = ["price_rows", "nutrient_rows", "max_foods"]
    status = (
        F.when(F.col("fdc_food_category").isNull(), "unmapped")
        .when(F.col("price_rows") == 0, "no_prices")
        .when(F.col("nutrient_rows") == 0, "no_profile")
        .otherwise("covered")
    )
    return (
        select_crosswalk_pairs(crosswalk)
        .join(profile_counts, "fdc_food_category", "left")
        .join(price_counts, "efpg_code", "full")
        .fillna(0, count_cols)
        .select("efpg_code", "fdc_food_category", *count_cols, status.alias("status"))
    )


def compute_crosswalk_change_impact(
    old_crosswalk: DataFrame,
    new_crosswalk: DataFrame,
    new_rows: DataFrame,
    changes: DataFrame,
) -> DataFrame:
    """Report each price category's mapping change and its impact on the per-dollar rows."""
    is_removed = F.col("removed")
    deltas = changes.groupBy("efpg_code").agg(
        (F.count_if(is_removed) - F.count_if(is_inserted())).alias("old_rows"),
        F.count_if(~is_removed & ~is_inserted() & differs("nutrient_rank")).alias(
            "reranked_rows"
        ),
    )
    new_counts = new_rows.groupBy("efpg_code").agg(
        F.count("*").alias("old_rows"), F.count("*").alias("new_rows")
    )
    totals = (
        F.sum(name).alias(name) for name in ("old_rows", "new_rows", "reranked_rows")
    )
    impact = union_all([new_counts, deltas]).groupBy("efpg_code").agg(*totals)
    old = F.col("old_category")
    new = F.col("new_category")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "remapped")
        .otherwise("same")
    )
    old_mappings = select_crosswalk_pairs(old_crosswalk).toDF(
        "efpg_code", "old_category"
    )
    new_mappings = select_crosswalk_pairs(new_crosswalk).toDF(
        "efpg_code", "new_category"
    )
    return (
        old_mappings.join(new_mappings, "efpg_code", "full")
        .withColumn("change", change_type)
        .join(impact, "efpg_code", "left")
        .fillna(0, ["old_rows", "new_rows", "reranked_rows"])
    )


def suggest_crosswalk_mappings(
    area_prices: DataFrame, crosswalk: DataFrame, foods: DataFrame, count: int = 3
) -> DataFrame:
    """Suggest the top nutrition categories for each unmapped price category, for manual review.

    Each word in the price category's name is matched against nutrition category names and their
    generic food descriptions. ``score``, from 0 to 1, is the weighted mean of the per-word match
    scores, with rare words weighted higher. Only categories that share a word are compared, and
    a price category with no matches gets one row with a null suggestion.
    """
    unmapped = materialize(
        _get_most_frequent_names(area_prices).join(
            select_crosswalk_pairs(crosswalk), "efpg_code", "left_anti"
        )
    )
    words = unmapped.select(
        "efpg_code", F.explode(word_stems(F.col("efpg_name"))).alias("word")
    )
    word_scores = materialize(
        _score_words_by_category(foods, words.select("word").distinct())
    )
    rarity = word_scores.groupBy("word").agg(
        (1 / F.log2(1 + F.count("*"))).alias("rarity")
    )
    weighted_words = words.join(rarity, "word", "left").fillna(1.0, ["rarity"])
    normalized_weight = F.col("rarity") / F.sum("rarity").over(
        Window.partitionBy("efpg_code")
    )
    category_scores = (
        weighted_words.withColumn("share", normalized_weight)
        .join(word_scores, "word")
        .groupBy("efpg_code", "food_category", "n_foods")
        .agg(
            F.round(F.sum(F.col("share") * F.col("evidence")), 6).alias("score"),
            F.array_join(F.array_sort(F.collect_list("word")), " ").alias(
                "shared_stems"
            ),
        )
    )
    order = [F.desc("score"), F.desc("n_foods"), F.asc("food_category")]
    top_matches = top_per_group(category_scores, ["efpg_code"], order, count)
    return unmapped.join(top_matches, "efpg_code", "left").select(
        "efpg_code",
        "efpg_name",
        "place",
        F.col("food_category").alias("suggested_category"),
        "score",
        "shared_stems",
        "n_foods",
    )


def _get_most_frequent_names(area_prices: DataFrame) -> DataFrame:
    """Return the most frequent non-empty name of each price category, or null if it has none."""
    name = F.nullif("efpg_name", F.lit("")).alias("efpg_name")
    name_counts = (
        drop_null_rows(area_prices, "efpg_code").groupBy("efpg_code", name).count()
    )
    order = [F.col("efpg_name").isNull(), F.desc("count"), F.asc("efpg_name")]
    return top_per_group(name_counts, ["efpg_code"], order, 1).select(
        "efpg_code", "efpg_name"
    )


def _score_words_by_category(foods: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Score how well each vocabulary word matches each nutrition category, from 0 to 1."""
    generic_foods = materialize(
        filter_generic_foods(foods).select("food_category", "description")
    )
    categories = generic_foods.groupBy("food_category").agg(
        F.count("*").alias("n_foods")
    )
    name_words = word_stems(F.col("food_category"))
    # Normalize by name length, since each word in a longer name is less informative.
    name_tokens = categories.select(
        "food_category",
        F.explode(name_words).alias("word"),
        F.try_divide(F.lit(1), F.sqrt(F.size(name_words))).alias("name_share"),
    )
    description_tokens = generic_foods.select(
        "food_category",
        F.explode(word_stems(F.col("description"))).alias("word"),
        F.lit(1).alias("mentions"),
    )
    name_score = NAME_WEIGHT * F.zeroifnull("name_share")
    food_score = (1 - NAME_WEIGHT) * F.col("mentions") / F.col("n_foods")
    return (
        union_all([name_tokens, description_tokens])
        .join(vocabulary, "word", "left_semi")
        .groupBy("food_category", "word")
        .agg(
            F.max("name_share").alias("name_share"),
            F.count("mentions").alias("mentions"),
        )
        .join(categories, "food_category")
        .select(
            "word",
            "food_category",
            "n_foods",
            (name_score + food_score).alias("evidence"),
        )
    )
