-- Each retail price against those one and twelve calendar months before it.
SELECT this.series_id, this.month_date, CAST(this.price_usd AS DOUBLE) AS price_usd,
    100 * (this.price_usd / nullif(last_month.price_usd, 0) - 1) AS mom_pct,
    100 * (this.price_usd / nullif(last_year.price_usd, 0) - 1) AS yoy_pct
FROM dated_prices AS this
LEFT JOIN dated_prices AS last_month ON last_month.series_id = this.series_id
    AND last_month.month_date = this.month_date - INTERVAL 1 MONTH
LEFT JOIN dated_prices AS last_year ON last_year.series_id = this.series_id
    AND last_year.month_date = this.month_date - INTERVAL 12 MONTH
