-- The labelled prices of the four years through 2025.
SELECT series_id, month_date, item_label, unit, price_usd, is_latest
FROM fct_bls_prices
WHERE item_label IS NOT NULL AND year BETWEEN 2022 AND 2025
