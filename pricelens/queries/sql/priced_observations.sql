-- The monthly observations that have a readable price, typed.
WITH typed AS (
    SELECT series_id, as_integer(year) AS year, try_cast(period[2:] AS BIGINT) AS month_num,
        as_decimal(value) AS price_usd, coalesce(lower(latest) = 'true', false) AS is_latest,
        loaded_at, source_file
    FROM raw_prices_bls
    WHERE regexp_full_match(period, 'M(0[1-9]|1[0-2])')
)
SELECT *, try(make_date(year, month_num, 1)) AS month_date FROM typed WHERE price_usd IS NOT NULL
