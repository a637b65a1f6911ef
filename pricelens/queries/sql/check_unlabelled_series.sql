-- The retail prices whose series the lookup lacks.
SELECT series_id, year, month_num, price_usd
FROM fct_bls_prices
WHERE series_id IS NOT NULL AND series_id NOT IN (SELECT series_id FROM bls_series_items)
