-- The raw observations of the newest file of each feed.
SELECT * EXCLUDE (stamp, feed)
FROM (
    SELECT *, regexp_extract(source_file, '[0-9]{8}T[0-9]{6}Z') AS stamp,
        regexp_replace(source_file, '[0-9]{8}T[0-9]{6}Z', '') AS feed
    FROM raw_prices_bls
)
QUALIFY stamp = '' OR stamp = max(stamp) OVER (PARTITION BY feed)
