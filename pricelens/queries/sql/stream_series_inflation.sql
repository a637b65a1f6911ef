-- Each series' newest row of the inflation table.
SELECT * FROM series_inflation
QUALIFY month_date = max(month_date) OVER (PARTITION BY series_id)
