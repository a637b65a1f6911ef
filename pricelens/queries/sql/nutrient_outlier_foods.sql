-- The amounts more than three interquartile ranges outside the quartiles.
WITH quartiles AS (
    SELECT [food_category, nutrient_number, unit] AS peers, count(*) AS n_foods,
        list_sort(list(amount_per_100g))[(count(*) + 3) // 4] AS q1,
        list_sort(list(amount_per_100g))[(3 * count(*) + 3) // 4] AS q3
    FROM food_nutrient_values
    GROUP BY peers
)
SELECT fdc_id, nutrient_number, unit, food_category, amount_per_100g, q1, q3, n_foods,
    CASE WHEN amount_per_100g < q1 THEN 'low' ELSE 'high' END AS side
FROM food_nutrient_values
JOIN quartiles ON peers IS NOT DISTINCT FROM [food_category, nutrient_number, unit]
WHERE amount_per_100g NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
