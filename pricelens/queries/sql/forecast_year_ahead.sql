-- Twelve predictions per series, each from the one before.
WITH RECURSIVE path AS (
    SELECT series, CAST(1 AS BIGINT) AS horizon, forecast_month AS reached, forecast AS price
    FROM series_forecasts
    UNION ALL
    SELECT series, horizon + 1, CAST(reached + INTERVAL 1 MONTH AS DATE),
        greatest(0, intercept + coef_prev * price + coef_sin * sin(2 * pi() * month(reached) / 12)
            + coef_cos * cos(2 * pi() * month(reached) / 12))
    FROM path JOIN series_forecasts USING (series)
    WHERE horizon < 12
)
SELECT series AS series_id, horizon, reached AS forecast_month,
    denoised(price) AS forecast_price_usd
FROM path
