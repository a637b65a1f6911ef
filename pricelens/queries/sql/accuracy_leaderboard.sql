-- The forecasts ranked by backtest error.
SELECT series_id, rank() OVER (ORDER BY mape_backtest NULLS LAST) AS accuracy_rank, item_label,
    unit, forecast_month, forecast_price_usd, last_actual_price_usd, pct_change_vs_last,
    mape_backtest, naive_mape_backtest
FROM fct_bls_forecast
