-- Each forecast against the merged price of its month.
SELECT forecasts.series_id, forecast_month, forecast_price_usd, last_actual_price_usd,
    CAST(price_usd AS DOUBLE) AS actual_price_usd,
    100 * abs(actual_price_usd - forecast_price_usd) / nullif(abs(actual_price_usd), 0) AS ape_pct,
    100 * abs(actual_price_usd - last_actual_price_usd) / nullif(abs(actual_price_usd), 0)
        AS naive_ape_pct
FROM fct_bls_forecast AS forecasts
LEFT JOIN merge_series_prices AS prices
    ON prices.series_id = forecasts.series_id AND month_date = forecast_month
