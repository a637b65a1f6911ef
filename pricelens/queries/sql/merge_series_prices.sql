-- The stored retail prices with the landed ones laid over them.
WITH merged AS (
    SELECT * FROM (
        SELECT *, 1 AS generation FROM fct_bls_prices
        UNION ALL SELECT *, 2 FROM stream_ingest_series_responses
    )
    QUALIFY generation = max(generation) OVER (PARTITION BY series_id, year, month_num)
)
SELECT merged.* EXCLUDE (generation), earlier.price_usd AS previous_price_usd,
    CASE WHEN earlier.price_usd IS NULL THEN 'inserted'
        WHEN earlier.price_usd <> merged.price_usd OR earlier.is_latest <> merged.is_latest
            THEN 'updated'
        ELSE 'unchanged' END AS change
FROM merged
LEFT JOIN fct_bls_prices AS earlier ON earlier.series_id IS NOT DISTINCT FROM merged.series_id
    AND earlier.year IS NOT DISTINCT FROM merged.year AND earlier.month_num = merged.month_num
