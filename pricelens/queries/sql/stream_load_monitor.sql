-- The observations of each load day, and their faults.
SELECT CAST(make_timestamp(epoch_us(loaded_at)) AS DATE) AS load_date, count(*) AS row_count,
    count(*) FILTER (period IS NULL OR NOT regexp_full_match(period, 'M(0[1-9]|1[0-2])'))
        AS non_monthly_rows,
    count(*) FILTER (as_decimal(value) IS NULL) AS unpriced_rows,
    count(*) FILTER (as_decimal(value) < 0) AS negative_rows,
    count(*) FILTER (items.series_id IS NULL) AS unlabelled_rows
FROM raw_prices_bls AS observations
LEFT JOIN bls_series_items AS items ON items.series_id = observations.series_id
GROUP BY load_date
