-- The sorted values of each picker.
WITH picks AS (
    SELECT 'region' AS dimension, region_name AS dimension_value, region_name AS display_label
    FROM fct_fmap_prices
    UNION SELECT 'category', efpg_name, efpg_name FROM fct_fmap_prices
    UNION SELECT 'month', month_date::VARCHAR, strftime(month_date, '%b %Y') FROM fct_fmap_prices
    UNION SELECT 'item', item_label, item_label FROM fct_bls_prices
)
SELECT dimension, dimension_value,
    row_number() OVER (PARTITION BY dimension ORDER BY dimension_value) AS sort_position,
    display_label
FROM picks
WHERE dimension_value IS NOT NULL
