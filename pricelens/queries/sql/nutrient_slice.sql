-- The protein rows of the per-dollar table.
SELECT efpg_code, efpg_name, region_code, region_name, month_date, fdc_food_category,
    nutrient_name, unit, CAST(mean_unit_value AS DOUBLE) AS mean_unit_value,
    CAST(amount_per_100g AS DOUBLE) AS amount_per_100g,
    CAST(amount_per_dollar AS DOUBLE) AS amount_per_dollar, nutrient_rank
FROM fct_nutrition_per_dollar
WHERE nutrient_number = '203' AND unit = 'G'
