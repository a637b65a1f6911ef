-- Whether each price category is mapped, priced and profiled.
WITH codes AS (
    SELECT efpg_code AS code FROM stg_prices_fmap WHERE efpg_code IS NOT NULL
    UNION SELECT fmap_efpg_code FROM category_crosswalk
), counted AS (
    SELECT code AS efpg_code, fdc_food_category,
        (SELECT count(*) FROM stg_prices_fmap AS p WHERE p.efpg_code = code) AS price_rows,
        (SELECT count(*) FROM dim_nutrition WHERE food_category = fdc_food_category)
            AS nutrient_rows,
        (SELECT coalesce(max(n_foods), 0) FROM dim_nutrition
            WHERE food_category = fdc_food_category) AS max_foods
    FROM codes LEFT JOIN category_crosswalk ON code = fmap_efpg_code
)
SELECT *, CASE WHEN fdc_food_category IS NULL THEN 'unmapped' WHEN price_rows = 0 THEN 'no_prices'
    WHEN nutrient_rows = 0 THEN 'no_profile' ELSE 'covered' END AS status
FROM counted
