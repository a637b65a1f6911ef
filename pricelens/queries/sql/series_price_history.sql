-- A version for each load that changes a month's price.
WITH as_of AS (
    SELECT series_id, month_date, loaded_at,
        last(price_usd ORDER BY source_file, price_usd) AS price_usd
    FROM priced_observations
    WHERE series_id IS NOT NULL AND month_date IS NOT NULL
    GROUP BY ALL
), revisions AS (
    SELECT * FROM as_of
    QUALIFY price_usd IS DISTINCT FROM
        lag(price_usd) OVER (PARTITION BY series_id, month_date ORDER BY loaded_at)
)
SELECT series_id, month_date, row_number() OVER in_time AS version_no, price_usd,
    loaded_at AS valid_from, lead(loaded_at) OVER in_time AS valid_to
FROM revisions
WINDOW in_time AS (PARTITION BY series_id, month_date ORDER BY loaded_at)
