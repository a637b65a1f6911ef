-- Every food priced in every region and month, and the best ten kept.
WITH cheapest AS (
    SELECT region_code, month_date, fdc_food_category, efpg_code, mean_unit_value
    FROM stg_prices_fmap JOIN category_crosswalk ON efpg_code = fmap_efpg_code
    WHERE region_code IS NOT NULL AND mean_unit_value > 0
    QUALIFY row_number() OVER (
        PARTITION BY region_code, month_date, fdc_food_category
        ORDER BY mean_unit_value, efpg_code) = 1
), offers AS (
    SELECT *,
        CAST(exact_ratio(amount_per_100g, mean_unit_value) AS DECIMAL(38, 9)) AS amount_per_dollar
    FROM cheapest JOIN food_nutrient_values ON food_category = fdc_food_category
    WHERE fdc_id IS NOT NULL AND nutrient_number = '203' AND unit = 'G' AND amount_per_100g > 0
)
SELECT region_code, month_date,
    row_number() OVER (
        PARTITION BY region_code, month_date
        ORDER BY amount_per_dollar DESC, amount_per_100g DESC, fdc_id) AS place,
    fdc_id, food_category, efpg_code, mean_unit_value, amount_per_100g, amount_per_dollar
FROM offers
QUALIFY place <= 10
