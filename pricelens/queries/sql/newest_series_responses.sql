-- The observations of the newest response file of each feed.
WITH stamped AS (
    SELECT source_file, regexp_extract(source_file, '[0-9]{8}T[0-9]{6}Z') AS stamp,
        regexp_replace(source_file, '[0-9]{8}T[0-9]{6}Z', '') AS feed
    FROM series_responses
    QUALIFY stamp = '' OR stamp = max(stamp) OVER (PARTITION BY feed)
)
SELECT * FROM load_series_responses WHERE source_file IN (SELECT source_file FROM stamped)
