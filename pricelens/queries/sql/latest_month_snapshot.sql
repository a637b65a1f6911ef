-- The labelled series in the newest month that any of them has.
SELECT * FROM series_inflation
WHERE item_label IS NOT NULL
QUALIFY month_date = max(month_date) OVER ()
