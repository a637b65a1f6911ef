-- The series, years and periods that occur in several raw rows.
SELECT series_id, year, period, count(*) AS row_count, count(DISTINCT value) AS value_count
FROM raw_prices_bls
GROUP BY ALL
HAVING count(*) > 1
