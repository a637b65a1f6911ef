-- Each price with its place in its series, the price before it, and its season.
SELECT series, month_date, price,
    row_number() OVER in_time AS place, count(*) OVER (PARTITION BY series) AS n_months,
    lag(price) OVER in_time AS prev_price,
    round(sin(2 * pi() * (month(month_date) - 1) / 12), 14) + 0 AS month_sin,
    round(cos(2 * pi() * (month(month_date) - 1) / 12), 14) + 0 AS month_cos
FROM modelled_series
WINDOW in_time AS (PARTITION BY series ORDER BY month_date)
