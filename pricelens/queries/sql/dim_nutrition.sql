-- The lower median amount per category, nutrient and unit.
SELECT food_category, nutrient_number, min(nutrient_name) AS nutrient_name, unit,
    count(*) AS n_foods,
    list_sort(list(amount_per_100g))[(count(*) + 1) // 2] AS amount_per_100g
FROM food_nutrient_values
GROUP BY food_category, nutrient_number, unit
