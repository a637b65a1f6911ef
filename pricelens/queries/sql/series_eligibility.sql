-- Each series' history, and whether it has twelve prices.
SELECT series_id, item_label, unit, count(*) AS n_months, min(month_date) AS first_month,
    max(month_date) AS last_month, last(price_usd ORDER BY month_date) AS last_price_usd,
    count(*) >= 12 AS eligible
FROM dated_prices
GROUP BY series_id, item_label, unit
