-- The series that the forecast statements work on: by default, the retail prices.
SELECT series_id AS series, month_date, CAST(price_usd AS DOUBLE) AS price FROM dated_prices
