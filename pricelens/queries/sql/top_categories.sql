-- Each region's ten best protein values in its latest month.
WITH newest AS (
    SELECT * FROM nutrient_slice
    WHERE region_name <> ''
    QUALIFY month_date = max(month_date) OVER (PARTITION BY region_name)
)
SELECT region_name,
    row_number() OVER (
        PARTITION BY region_name
        ORDER BY amount_per_dollar DESC, efpg_code, region_code NULLS LAST) AS place,
    month_date, efpg_code, efpg_name, fdc_food_category, mean_unit_value, amount_per_100g,
    amount_per_dollar
FROM newest
WHERE amount_per_dollar IS NOT NULL
QUALIFY place <= 10
