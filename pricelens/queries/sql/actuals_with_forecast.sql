-- The history of each forecast series, and its forecast point.
SELECT series_id, month_date, 'actual' AS kind, item_label, CAST(price_usd AS DOUBLE) AS price_usd
FROM dated_prices
WHERE series_id IN (SELECT series_id FROM fct_bls_forecast)
UNION ALL
SELECT series_id, forecast_month, 'forecast', item_label, forecast_price_usd FROM fct_bls_forecast
