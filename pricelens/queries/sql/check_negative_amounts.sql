-- The per-dollar rows below zero.
SELECT efpg_code, region_code, month_date, nutrient_number, unit, mean_unit_value,
    amount_per_100g, amount_per_dollar
FROM fct_nutrition_per_dollar
WHERE amount_per_dollar < 0
