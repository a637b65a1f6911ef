-- The backtest under the standard penalty.
SELECT series AS series_id, month_date, n_train AS n_train_months, price AS actual_usd,
    denoised(predicted) AS predicted_usd, prev_price AS naive_usd, denoised(ape) AS ape_pct,
    denoised(naive_ape) AS naive_ape_pct
FROM backtest_points
WHERE penalty = '1'
