-- The failures of each check on the lookups and the staging views.
WITH checked (table_name, results) AS (
    SELECT 'category_crosswalk', [
        ('not_null', 'fmap_efpg_code', count(*) - count(fmap_efpg_code)),
        ('not_null', 'fdc_food_category', count(*) - count(fdc_food_category)),
        ('unique', 'fmap_efpg_code', (
            SELECT count(fmap_efpg_code) FROM (
                SELECT fmap_efpg_code FROM category_crosswalk GROUP BY 1 HAVING count(*) > 1)))
    ] FROM category_crosswalk
    UNION ALL
    SELECT 'bls_series_items', [
        ('not_null', 'series_id', count(*) - count(series_id)),
        ('unique', 'series_id', (
            SELECT count(series_id) FROM (
                SELECT series_id FROM bls_series_items GROUP BY 1 HAVING count(*) > 1)))
    ] FROM bls_series_items
    UNION ALL
    SELECT 'stg_nutrition', [
        ('not_null', 'fdc_id', count(*) - count(fdc_id)),
        ('unique', 'fdc_id', (
            SELECT count(fdc_id) FROM (
                SELECT fdc_id FROM stg_nutrition GROUP BY 1 HAVING count(*) > 1)))
    ] FROM stg_nutrition
    UNION ALL
    SELECT 'stg_prices_bls', [
        ('not_null', 'series_id', count(*) - count(series_id)),
        ('not_null', 'month_date', count(*) - count(month_date)),
        ('grain', 'series_id,month_date', (
            SELECT count(*) FROM (
                SELECT series_id, month_date
                FROM stg_prices_bls GROUP BY 1, 2 HAVING count(*) > 1))),
        ('minimum', 'price_usd', count(*) FILTER (price_usd < 0)),
        ('relationship', 'series_id', count(series_id) FILTER (
            series_id NOT IN (SELECT series_id FROM bls_series_items)))
    ] FROM stg_prices_bls
    UNION ALL
    SELECT 'stg_prices_fmap', [
        ('not_null', 'efpg_code', count(*) - count(efpg_code)),
        ('not_null', 'region_code', count(*) - count(region_code)),
        ('not_null', 'month_date', count(*) - count(month_date)),
        ('not_null', 'mean_unit_value', count(*) - count(mean_unit_value)),
        ('grain', 'efpg_code,region_code,month_date', (
            SELECT count(*) FROM (
                SELECT efpg_code, region_code, month_date
                FROM stg_prices_fmap GROUP BY 1, 2, 3 HAVING count(*) > 1))),
        ('minimum', 'mean_unit_value', count(*) FILTER (mean_unit_value < 0))
    ] FROM stg_prices_fmap
    UNION ALL
    SELECT 'stg_fmap_price_index', [
        ('not_null', 'efpg_code', count(*) - count(efpg_code)),
        ('not_null', 'month_date', count(*) - count(month_date)),
        ('grain', 'efpg_code,region_code,month_date', (
            SELECT count(*) FROM (
                SELECT efpg_code, region_code, month_date
                FROM stg_fmap_price_index GROUP BY 1, 2, 3 HAVING count(*) > 1)))
    ] FROM stg_fmap_price_index
)
SELECT table_name, result[1] AS check_kind, result[2] AS column_names, result[3] AS failures,
    failures = 0 AS passed
FROM (SELECT table_name, unnest(results) AS result FROM checked)
