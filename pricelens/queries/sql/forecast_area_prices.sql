-- The forecast of each category and region.
-- with modelled_series from area_series
SELECT series.efpg_code AS efpg_code, series.region_code AS region_code, forecast_month,
    denoised(forecast) AS forecast_unit_value, last_price AS last_unit_value,
    denoised(mape) AS mape_backtest, denoised(naive_mape) AS naive_mape_backtest,
    n_backtest_points, n_months AS n_train_months
FROM series_forecasts
