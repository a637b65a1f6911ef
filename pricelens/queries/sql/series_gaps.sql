-- Consecutive rows of a series that lie more than a month apart.
SELECT series_id, CAST(month_date + INTERVAL 1 MONTH AS DATE) AS first_missing,
    CAST(lead(month_date) OVER in_time - INTERVAL 1 MONTH AS DATE) AS last_missing,
    date_diff('month', month_date, last_missing) AS missing_months,
    price_usd AS price_before, lead(price_usd) OVER in_time AS price_after
FROM dated_prices
WINDOW in_time AS (PARTITION BY series_id ORDER BY month_date)
QUALIFY missing_months > 0
