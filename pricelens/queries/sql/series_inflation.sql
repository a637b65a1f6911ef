-- Each retail price against the rows one and twelve before it.
SELECT series_id, month_date, item_label, unit, CAST(price_usd AS DOUBLE) AS price_usd,
    100 * (price_usd / nullif(lag(price_usd, 1) OVER in_time, 0) - 1) AS mom_pct,
    100 * (price_usd / nullif(lag(price_usd, 12) OVER in_time, 0) - 1) AS yoy_pct
FROM dated_prices
WINDOW in_time AS (PARTITION BY series_id ORDER BY month_date)
