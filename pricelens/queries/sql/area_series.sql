-- The regional prices in the shape of modelled series.
SELECT {'efpg_code': efpg_code, 'region_code': region_code} AS series, month_date,
    CAST(mean_unit_value AS DOUBLE) AS price
FROM stg_prices_fmap
WHERE efpg_code IS NOT NULL AND region_code IS NOT NULL
