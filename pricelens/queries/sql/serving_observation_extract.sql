-- Every raw observation, renamed, with a price that has the form of a number as a finite float.
SELECT source_file, series_id, year AS price_year, period AS price_period,
    CASE WHEN regexp_full_match(
            value, '[\t-\r ]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[\t-\r ]*')
        AND isfinite(try_cast(value AS DOUBLE)) THEN try_cast(value AS DOUBLE) END AS price_usd,
    loaded_at
FROM raw_prices_bls
