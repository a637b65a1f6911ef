-- The per-dollar rows ranked fifth or better.
SELECT efpg_code, region_code, month_date, nutrient_number, unit, efpg_name, region_name,
    amount_per_dollar, nutrient_rank
FROM fct_nutrition_per_dollar
WHERE nutrient_rank <= 5
