-- The nutrients of the per-dollar table.
SELECT DISTINCT nutrient_number, nutrient_name, unit,
    coalesce(nutrient_name, nutrient_number) || ' (' || unit || ') / $' AS display_label,
    coalesce(nutrient_number = '203' AND unit = 'G', false) AS is_default
FROM fct_nutrition_per_dollar
