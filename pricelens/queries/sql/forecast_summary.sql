-- The forecast table's mean errors, before it exists and after.
SELECT 'after' AS stage, count(*) AS series_count, avg(mape_backtest) AS mean_mape,
    avg(naive_mape_backtest) AS mean_naive_mape, max(generated_at) AS generated_at
FROM fct_bls_forecast
UNION ALL SELECT 'before', 0, NULL, NULL, NULL
