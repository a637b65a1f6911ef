-- The dashboard's columns of the regional prices.
SELECT efpg_code, efpg_name, region_code, region_name, month_date,
    CAST(mean_unit_value AS DOUBLE) AS mean_unit_value,
    CAST(price_index_geks AS DOUBLE) AS price_index_geks
FROM fct_fmap_prices
