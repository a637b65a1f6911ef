-- The failures of each check on the analytics tables.
WITH checked (table_name, results) AS (
    SELECT 'fct_fmap_prices', [
        ('not_null', 'efpg_code', count(*) - count(efpg_code)),
        ('not_null', 'region_code', count(*) - count(region_code)),
        ('not_null', 'month_date', count(*) - count(month_date)),
        ('not_null', 'mean_unit_value', count(*) - count(mean_unit_value)),
        ('grain', 'efpg_code,region_code,month_date', (
            SELECT count(*) FROM (
                SELECT efpg_code, region_code, month_date
                FROM fct_fmap_prices GROUP BY 1, 2, 3 HAVING count(*) > 1))),
        ('minimum', 'mean_unit_value', count(*) FILTER (mean_unit_value < 0))
    ] FROM fct_fmap_prices
    UNION ALL
    SELECT 'fct_bls_prices', [
        ('not_null', 'series_id', count(*) - count(series_id)),
        ('not_null', 'month_date', count(*) - count(month_date)),
        ('not_null', 'price_usd', count(*) - count(price_usd)),
        ('grain', 'series_id,month_date', (
            SELECT count(*) FROM (
                SELECT series_id, month_date
                FROM fct_bls_prices GROUP BY 1, 2 HAVING count(*) > 1))),
        ('minimum', 'price_usd', count(*) FILTER (price_usd < 0))
    ] FROM fct_bls_prices
    UNION ALL
    SELECT 'dim_nutrition', [
        ('not_null', 'food_category', count(*) - count(food_category)),
        ('not_null', 'nutrient_number', count(*) - count(nutrient_number)),
        ('not_null', 'unit', count(*) - count(unit)),
        ('not_null', 'amount_per_100g', count(*) - count(amount_per_100g)),
        ('grain', 'food_category,nutrient_number,unit', (
            SELECT count(*) FROM (
                SELECT food_category, nutrient_number, unit
                FROM dim_nutrition GROUP BY 1, 2, 3 HAVING count(*) > 1))),
        ('minimum', 'n_foods', count(*) FILTER (n_foods < 1)),
        ('minimum', 'amount_per_100g', count(*) FILTER (amount_per_100g < 0))
    ] FROM dim_nutrition
    UNION ALL
    SELECT 'fct_nutrition_per_dollar', [
        ('not_null', 'efpg_code', count(*) - count(efpg_code)),
        ('not_null', 'region_code', count(*) - count(region_code)),
        ('not_null', 'month_date', count(*) - count(month_date)),
        ('not_null', 'nutrient_number', count(*) - count(nutrient_number)),
        ('not_null', 'unit', count(*) - count(unit)),
        ('grain', 'efpg_code,region_code,month_date,nutrient_number,unit', (
            SELECT count(*) FROM (
                SELECT efpg_code, region_code, month_date, nutrient_number, unit
                FROM fct_nutrition_per_dollar GROUP BY 1, 2, 3, 4, 5 HAVING count(*) > 1))),
        ('minimum', 'amount_per_dollar', count(*) FILTER (amount_per_dollar < 0)),
        ('relationship', 'efpg_code', count(efpg_code) FILTER (
            efpg_code NOT IN (SELECT fmap_efpg_code FROM category_crosswalk)))
    ] FROM fct_nutrition_per_dollar
)
SELECT table_name, result[1] AS check_kind, result[2] AS column_names, result[3] AS failures,
    failures = 0 AS passed
FROM (SELECT table_name, unnest(results) AS result FROM checked)
