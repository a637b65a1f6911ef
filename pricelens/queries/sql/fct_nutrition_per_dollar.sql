-- Every nutrient per dollar, ranked within its region and month.
WITH amounts AS (
    SELECT efpg_code, efpg_name, region_code, region_name, year, month_num, month_date,
        mean_unit_value, fdc_food_category, nutrient_number, nutrient_name, unit, amount_per_100g,
        CAST(exact_ratio(amount_per_100g, mean_unit_value) AS DECIMAL(38, 9)) AS amount_per_dollar
    FROM stg_prices_fmap
    JOIN category_crosswalk ON efpg_code = fmap_efpg_code
    JOIN dim_nutrition ON food_category = fdc_food_category
)
SELECT *, rank() OVER (
    PARTITION BY region_code, month_date, nutrient_number, unit
    ORDER BY amount_per_dollar DESC NULLS LAST) AS nutrient_rank
FROM amounts
