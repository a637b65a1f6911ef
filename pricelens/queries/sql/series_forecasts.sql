-- Each series' final model, its unrounded forecast and its backtest errors.
WITH errors AS (
    SELECT series, avg(ape) AS mape, avg(naive_ape) AS naive_mape, count(ape) AS points
    FROM backtest_points
    WHERE penalty = '1'
    GROUP BY series
)
SELECT series, n_months, month_date AS last_month, price AS last_price,
    intercept, coef_prev, coef_sin, coef_cos,
    CAST(month_date + INTERVAL 1 MONTH AS DATE) AS forecast_month,
    greatest(0, intercept + coef_prev * price + coef_sin * sin(2 * pi() * month(month_date) / 12)
        + coef_cos * cos(2 * pi() * month(month_date) / 12)) AS forecast,
    mape, naive_mape, coalesce(points, 0) AS n_backtest_points
FROM ridge_fits
JOIN series_features USING (series)
LEFT JOIN errors USING (series)
WHERE penalty = '1' AND n_train = n_months AND place = n_months
