-- The first labelled series' prices, its forecast, and the two ends of the line between them.
WITH chosen AS (
    SELECT * FROM fct_bls_forecast WHERE item_label IS NOT NULL
    ORDER BY item_label, series_id LIMIT 1
), points AS (
    SELECT series_id, 'actual' AS kind, month_date, CAST(price_usd AS DOUBLE) AS price_usd
    FROM dated_prices
    UNION ALL SELECT series_id, 'forecast', forecast_month, forecast_price_usd FROM chosen
    UNION ALL SELECT series_id, 'connector', forecast_month, forecast_price_usd FROM chosen
    UNION ALL SELECT series_id, 'connector', last_actual_month, last_actual_price_usd FROM chosen
)
SELECT series_id, kind, month_date, item_label, unit, price_usd,
    CASE kind WHEN 'forecast' THEN pct_change_vs_last END AS pct_change_vs_last,
    CASE kind WHEN 'forecast' THEN mape_backtest END AS mape_backtest,
    CASE kind WHEN 'forecast' THEN naive_mape_backtest END AS naive_mape_backtest
FROM points JOIN chosen USING (series_id)
