-- The training rows of the forecast.
SELECT series AS series_id, month_date, price AS price_usd, prev_price, month_sin, month_cos
FROM series_features
WHERE place > 1
