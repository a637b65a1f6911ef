"""Tests for the models and reports against hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from pricelens import tables
from pricelens.plans import crosswalk, marts, nutrition, prices, serving, staging
from pricelens.queries.dataset import Dataset
from tests.builders import (
    FIRST_LOAD_TIME,
    SECOND_LOAD_TIME,
    THIRD_LOAD_TIME,
    make_area_record,
    make_food,
    make_food_rows,
    make_df,
    month,
    make_nutrient,
    make_observation,
    make_observations,
    make_worksheet_rows,
)
from tests.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def retail_prices(spark):
    raw_rows = [
        make_observation("A", "M01", "2.00"),
        make_observation("A", "M01", "2.50", file="f2"),
        make_observation("A", "M02", "3.00"),
        make_observation("A", "M02", "-", file="f2"),
        make_observation("A", "M04", "3.30", file="f2", latest="true"),
        make_observation("A", "M13", "2.90", file="f2"),
        make_observation("B", "M01", "1.00", file="f2", latest="yes"),
        make_observation("C", "M02", "4.00"),
    ]
    items_df = make_df(
        spark, tables.BLS_SERIES_ITEMS, [("A", "Eggs", "dozen"), ("C", "Milk", "litre")]
    )
    return staging.stg_prices_bls(
        make_df(spark, tables.RAW_PRICES_BLS, raw_rows), items_df
    )


@pytest.fixture(scope="module")
def cheese_profile(spark):
    foods = [
        make_food(1, " Hard  Cheese ", make_nutrient(10), make_nutrient(20)),
        make_food(2, "hard cheese", make_nutrient(24), data_type="SR Legacy"),
        make_food(3, "HARD CHEESE", make_nutrient(26), data_type="Survey (FNDDS)"),
        make_food(4, "hard cheese", make_nutrient(90)),
        make_food(5, "hard cheese", make_nutrient(99), data_type="Branded"),
        make_food(6, "Not in a food category", make_nutrient(5)),
        make_food(7, "hard cheese", make_nutrient("n/a")),
    ]
    raw_df = make_df(spark, tables.RAW_NUTRITION, make_food_rows(foods))
    return marts.dim_nutrition(staging.stg_nutrition(raw_df))


@pytest.fixture(scope="module")
def area_prices(spark):
    january = [
        make_area_record(c, 0, 0, p)
        for c, p in enumerate([0.5, 0.5, 0.7, 0, 0.1], start=1)
    ]
    rows = make_worksheet_rows(
        [*january, make_area_record(3, 0, 1, 0.6), make_area_record(1, 7, 0, 2)]
    )
    return staging.stg_prices_fmap(make_df(spark, tables.RAW_PRICES_FMAP, rows))


@pytest.fixture(scope="module")
def per_dollar(spark, area_prices, cheese_profile):
    crosswalk_df = make_df(
        spark, tables.CATEGORY_CROSSWALK, [("", c, "hard cheese") for c in range(1, 5)]
    )
    return marts.fct_nutrition_per_dollar(area_prices, crosswalk_df, cheese_profile)


def test_staging_keeps_latest_valid_revision(retail_prices):
    assert collect_sorted_rows(
        retail_prices, "series_id", "item_label", "month_num", "price_usd"
    ) == [
        ("A", "Eggs", 1, Decimal("2.5")),
        ("A", "Eggs", 2, Decimal("3")),
        ("A", "Eggs", 4, Decimal("3.3")),
        ("B", None, 1, Decimal("1")),
        ("C", "Milk", 2, Decimal("4")),
    ]
    assert collect_sorted_rows(
        retail_prices.filter("is_latest"), "series_id", "month_num"
    ) == [("A", 4)]


def test_inflation_uses_previous_row_and_gaps_report_missing_months(retail_prices):
    sorted_rows = serving.sort_by_series_and_month(
        serving.series_inflation(retail_prices)
    ).collect()
    assert [row.mom_pct for row in sorted_rows] == [
        None,
        20,
        pytest.approx(10),
        None,
        None,
    ]
    march = date(2024, 3, 1)
    assert collect_sorted_rows(prices.series_gaps(retail_prices)) == [
        ("A", march, march, 1, 3, Decimal("3.3"))
    ]


@pytest.mark.parametrize("items, series", [(None, ["A"]), (["Milk"], ["C"]), ([], [])])
def test_snapshot_uses_latest_month_of_selected_items(retail_prices, items, series):
    snapshot_df = serving.latest_month_snapshot(retail_prices, items)
    assert [row.series_id for row in snapshot_df.collect()] == series


def test_recent_prices_span_four_years(retail_prices):
    row_counts = {
        y: serving.get_recent_prices(retail_prices, y).count()
        for y in (2023, 2027, 2028)
    }
    assert row_counts == {2023: 0, 2027: 4, 2028: 0}


def test_reverting_to_earlier_price_creates_new_version(spark):
    loads = [
        ("2.0", FIRST_LOAD_TIME),
        ("2.00", FIRST_LOAD_TIME.replace(day=20)),
        ("3", SECOND_LOAD_TIME),
        ("2", THIRD_LOAD_TIME),
    ]
    raw_rows = [
        make_observation("A", "M01", value, at=load_time) for value, load_time in loads
    ]
    history_df = prices.build_series_price_history(
        make_df(spark, tables.RAW_PRICES_BLS, raw_rows)
    )
    versions_df = history_df.selectExpr("version_no", "price_usd", "valid_to IS NULL")
    assert collect_sorted_rows(versions_df) == [
        (1, 2, False),
        (2, 3, False),
        (3, 2, True),
    ]


def test_nutrition_profile_uses_lower_median_of_generic_foods(cheese_profile):
    assert collect_sorted_rows(cheese_profile) == [
        ("hard cheese", "203", "Protein", "G", 4, 24)
    ]


def test_unquoted_json_numbers_preserve_precision(spark):
    record = '{"Year": 2016, "Month": 1, "Unit_value_mean_wtd": 123456789.123456789}'
    staged_df = staging.stg_prices_fmap(
        make_df(spark, tables.RAW_PRICES_FMAP, make_worksheet_rows([record]))
    )
    assert collect_sorted_rows(staged_df, "mean_unit_value") == [
        (Decimal("123456789.123456789"),)
    ]

    nutrients_json = (
        '[{"nutrientNumber":269.30,"value":4e-05},{"nutrientNumber":"269.3","value":1}]'
    )
    foods_df = make_df(
        spark, tables.CLEAN_FOODS, [(1, "Tea", "Foundation", "tea", nutrients_json)]
    )
    assert collect_sorted_rows(
        marts.food_nutrient_values(foods_df), "nutrient_number", "amount_per_100g"
    ) == [
        ("269.3", 1),
        ("269.30", Decimal("0.00004")),
    ]


def test_tied_amounts_share_rank_and_zero_price_ranks_last(per_dollar):
    january_df = per_dollar.filter("region_code = 0 AND month_num = 1")
    assert collect_sorted_rows(
        january_df, "efpg_code", "amount_per_dollar", "nutrient_rank"
    ) == [
        (1, 48, 1),
        (2, 48, 1),
        (3, Decimal("34.285714286"), 3),
        (4, None, 4),
    ]


def test_top_categories_apply_filters_and_count_limit(per_dollar):
    def collect_top(**kwargs):
        return collect_sorted_rows(
            serving.get_top_categories(per_dollar, **kwargs), "region_name", "efpg_code"
        )

    assert collect_top() == [("area 7", 1), ("national", 3)]
    assert collect_top(region="national", month=month(0, 2016), count=1) == [
        ("national", 1)
    ]
    assert collect_top(nutrient=serving.Nutrient("0203", "G")) == []


def test_nutrient_options_are_sorted_by_name(spark):
    nutrients = [
        ("303", "Iron", "MG"),
        ("208", "Energy", "kJ"),
        ("203", "Protein", "G"),
    ]
    nutrients += [("208", "Energy", "KCAL"), ("303", "Iron", "MG")]
    df = make_df(
        spark, "nutrient_number string, nutrient_name string, unit string", nutrients
    )
    options = serving.get_nutrient_options(df).collect()
    assert [(row.display_label, row.is_default) for row in options] == [
        ("Energy (KCAL) / $", False),
        ("Energy (kJ) / $", False),
        ("Iron (MG) / $", False),
        ("Protein (G) / $", True),
    ]


def test_serving_renames_columns_and_casts_strings_to_double(spark):
    cases = {" 4.250\t": 4.25, "2.5e0": 2.5, "-0.5": -0.5, "0": 0.0}
    cases |= dict.fromkeys(
        ["", "-", "NaN", "Infinity", "1,204.5", "3.120(P)", "1d", "1e999", None]
    )
    df = make_df(spark, "a string, b string, c int", [(text, text) for text in cases])
    projected_df = serving.project_for_serving(
        df, "a", "b", names={"b": "usd"}, floats=["b", "absent"]
    )
    assert projected_df.dtypes == [("a", "string"), ("usd", "double")]
    assert dict(projected_df.collect()) == cases


def test_calendar_inflation_is_null_across_a_gap(spark):
    raw_df = make_df(
        spark,
        tables.RAW_PRICES_BLS,
        make_observations("A", [2, 3, None, *[4] * 9, 5, None, 6]),
    )
    inflation_df = prices.calendar_inflation(staging.deduplicate_series_prices(raw_df))
    by_month = {
        row.month_date: (row.mom_pct, row.yoy_pct) for row in inflation_df.collect()
    }
    expected = {1: (50, None), 3: (None, None), 12: (25, 150), 14: (None, None)}
    assert {offset: by_month[month(offset)] for offset in expected} == expected


def test_revisions_are_aggregated_by_load_date(spark):
    raw_rows = make_observations("A", [2, 4, 7]) + make_observations(
        "A", [3, 3, 7, 9], at=SECOND_LOAD_TIME
    )
    history_df = prices.build_series_price_history(
        make_df(spark, tables.RAW_PRICES_BLS, raw_rows)
    )
    assert collect_sorted_rows(prices.summarize_price_revisions(history_df)) == [
        (FIRST_LOAD_TIME.date(), 3, 0, None, None),
        (SECOND_LOAD_TIME.date(), 1, 2, 37.5, 50),
    ]


def test_each_price_index_chain_starts_at_100(spark):
    # In February, one price quadruples while its expenditure share grows from 1/4 to 3/4.
    purchases = [
        (1, 0, 1, 10),
        (2, 0, 1, 30),
        (1, 1, 4, 30),
        (2, 1, 1, 10),
        (1, 2, 2, 5),
    ]
    purchases += [(1, 4, 8, 5), (1, 5, 10, 5)]
    records = [
        make_area_record(c, 0, n, p, Purchase_dollars_wtd=spend)
        for c, n, p, spend in purchases
    ]
    raw_df = make_df(spark, tables.RAW_PRICES_FMAP, make_worksheet_rows(records))
    index_df = prices.compute_chained_price_index(
        staging.deduplicate_area_purchases(raw_df)
    ).selectExpr(
        "month(month_date)",
        "month(base_month)",
        "category_count",
        "round(price_index, 9)",
    )
    assert sorted(index_df.collect()) == [
        (1, 1, 0, 100),
        (2, 1, 2, 200),
        (3, 1, 1, 100),
        (5, 5, 0, 100),
        (6, 5, 1, 125),
    ]


def test_regional_premium_compares_only_matching_categories(spark):
    category_prices = [(1, 0, 1), (2, 0, 4), (1, 7, 8), (2, 7, 2), (3, 7, 99)]
    rows = make_worksheet_rows(
        [make_area_record(c, region, 0, price) for c, region, price in category_prices]
    )
    staged_df = staging.stg_prices_fmap(make_df(spark, tables.RAW_PRICES_FMAP, rows))
    premium = collect_sorted_rows(prices.compute_regional_price_premium(staged_df))
    assert premium == [(7, month(0, 2016), 2, pytest.approx(2), 1)]


def test_streak_ends_when_outranked_or_month_is_missing(spark, cheese_profile):
    by_category = {1: [1, 1, 3, 1, None, 1], 2: [2, 1, 2, 2, None, 2]}
    records = [
        make_area_record(c, 0, *month_price)
        for c, series in by_category.items()
        for month_price in enumerate(series)
    ]
    staged_df = staging.stg_prices_fmap(
        make_df(spark, tables.RAW_PRICES_FMAP, make_worksheet_rows(records))
    )
    crosswalk_df = make_df(
        spark, tables.CATEGORY_CROSSWALK, [("", c, "hard cheese") for c in (1, 2)]
    )
    ranked_df = marts.fct_nutrition_per_dollar(staged_df, crosswalk_df, cheese_profile)
    streaks_df = nutrition.find_best_value_streaks(ranked_df)
    actual = streaks_df.selectExpr(
        "efpg_code", "month(first_month)", "month_count"
    ).collect()
    assert sorted(actual) == [(1, 1, 2), (1, 4, 1), (1, 6, 1), (2, 2, 2)]


def test_top_foods_use_lowest_category_price(spark, area_prices):
    mappings = [("", 1, "fish"), ("", 3, "fish"), ("", 4, "fish"), ("", 5, "beans")]
    foods = [
        make_food(1, "fish", make_nutrient(20)),
        make_food(2, "fish", make_nutrient(30)),
    ]
    foods += [
        make_food(3, "beans", make_nutrient(5)),
        make_food(4, "beans", make_nutrient(1)),
    ]
    staged_df = staging.stg_nutrition(
        make_df(spark, tables.RAW_NUTRITION, make_food_rows(foods))
    )
    crosswalk_df = make_df(spark, tables.CATEGORY_CROSSWALK, mappings)
    nutrients_df = marts.food_nutrient_values(staged_df)
    top_foods_df = nutrition.get_top_foods_per_dollar(
        area_prices, crosswalk_df, nutrients_df, count=3
    )
    january_df = top_foods_df.filter("region_code = 0 AND month_date = '2016-01-01'")
    assert collect_sorted_rows(
        january_df, "place", "fdc_id", "efpg_code", "amount_per_dollar"
    ) == [
        (1, 2, 1, 60),
        (2, 3, 5, 50),
        (3, 1, 1, 40),
    ]


def test_price_trends_apply_explicit_filters(area_prices):
    category_trend_df = serving.get_price_trend_by_category(
        area_prices, "national", ["category 3"]
    )
    assert collect_sorted_rows(category_trend_df, "mean_unit_value") == [(0.6,), (0.7,)]
    region_trend_df = serving.get_price_trend_by_region(
        area_prices, "category 1", ["area 7", "nowhere"]
    )
    assert collect_sorted_rows(region_trend_df, "mean_unit_value") == [(2.0,)]
    assert serving.get_price_trend_by_category(area_prices, categories=[]).isEmpty()
    assert serving.get_price_trend_by_region(area_prices.limit(0)).isEmpty()


def test_joining_indexes_to_prices_adds_no_rows(spark):
    price_records = [
        make_area_record(1, 0, offset, 1, Price_index_GEKS=1) for offset in (-1, 0)
    ]
    index_records = [
        make_area_record(1, 0, m, Price_index_GEKS=2, Price_index_CCD=3) for m in (0, 1)
    ]
    rows = make_worksheet_rows(price_records) + make_worksheet_rows(
        index_records, "supplemental.xlsx"
    )
    raw_df = make_df(spark, tables.RAW_PRICES_FMAP, rows)
    fact_df = marts.fct_fmap_prices(
        staging.stg_prices_fmap(raw_df), staging.stg_fmap_price_index(raw_df)
    )
    actual = collect_sorted_rows(fact_df, "year", "price_index_geks", "price_index_ccd")
    assert actual == [(2015, 1, None), (2016, 1, 3)]


def test_suggestions_use_descriptions_when_no_name_matches(spark):
    names = {1: "Eggs and egg substitutes", 2: "Cheddar, aged", 3: "Bottled water"}
    records = [
        make_area_record(code, 0, 0, 1, EFPG_name=name) for code, name in names.items()
    ]
    foods = [
        make_food(1, "Dairy and egg products", description="Egg, whole"),
        make_food(2, "Fats and oils", description="Olive oil"),
        make_food(3, "Cheese", description="Cheddar"),
    ]
    suggestions_df = crosswalk.suggest_crosswalk_mappings(
        staging.stg_prices_fmap(
            make_df(spark, tables.RAW_PRICES_FMAP, make_worksheet_rows(records))
        ),
        make_df(spark, tables.CATEGORY_CROSSWALK, []),
        staging.stg_nutrition(
            make_df(spark, tables.RAW_NUTRITION, make_food_rows(foods))
        ),
        count=1,
    )
    actual = collect_sorted_rows(suggestions_df, "efpg_code", "suggested_category")
    assert actual == [(1, "dairy and egg products"), (2, "cheese"), (3, None)]


def test_suggestions_recover_held_out_crosswalk(spark, data_root):
    data = Dataset(spark, str(data_root / "sf0.01"))
    curated_df = data.category_crosswalk
    coverage_df = crosswalk.crosswalk_coverage(
        data.stg_prices_fmap, curated_df, data.dim_nutrition
    )
    expected = dict(
        collect_sorted_rows(
            coverage_df.filter("status = 'covered'"), "efpg_code", "fdc_food_category"
        )
    )
    suggestions_df = crosswalk.suggest_crosswalk_mappings(
        data.stg_prices_fmap, curated_df.limit(0), data.stg_nutrition, count=1
    )
    suggested = dict(
        collect_sorted_rows(suggestions_df, "efpg_code", "suggested_category")
    )
    assert len(expected) >= 10
    assert sum(
        suggested[code] == target for code, target in expected.items()
    ) >= 0.9 * len(expected)
