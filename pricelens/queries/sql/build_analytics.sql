-- The size of everything that a build publishes.
SELECT 'stg_nutrition' AS table_name, 'staging' AS layer, 'view' AS kind, count(*) AS row_count
FROM stg_nutrition
UNION ALL SELECT 'stg_prices_bls', 'staging', 'view', count(*) FROM stg_prices_bls
UNION ALL SELECT 'stg_prices_fmap', 'staging', 'view', count(*) FROM stg_prices_fmap
UNION ALL SELECT 'stg_fmap_price_index', 'staging', 'view', count(*) FROM stg_fmap_price_index
UNION ALL SELECT 'fct_bls_prices', 'analytics', 'table', count(*) FROM fct_bls_prices
UNION ALL SELECT 'fct_fmap_prices', 'analytics', 'table', count(*) FROM fct_fmap_prices
UNION ALL SELECT 'dim_nutrition', 'analytics', 'table', count(*) FROM dim_nutrition
UNION ALL SELECT 'fct_nutrition_per_dollar', 'analytics', 'table', count(*)
    FROM fct_nutrition_per_dollar
UNION ALL SELECT 'category_crosswalk', 'analytics', 'table', count(*) FROM category_crosswalk
UNION ALL SELECT 'bls_series_items', 'analytics', 'table', count(*) FROM bls_series_items
