-- One untouched row per observation in the landed responses.
WITH series AS (
    SELECT source_file, unnest(
        CASE WHEN source_file LIKE '%.json' THEN json_extract(content, '$.Results.series[*]') END
    ) AS body
    FROM series_responses
), observations AS (
    SELECT source_file, json_text(body, 'seriesID') AS series_id,
        json_extract(body, '$.data[*]') AS points
    FROM series
)
SELECT source_file, series_id,
    json_text(point, 'year') AS year,
    json_text(point, 'period') AS period,
    json_text(point, 'periodName') AS period_name,
    json_text(point, 'value') AS value,
    json_text(point, 'latest') AS latest,
    coalesce(CAST(json_extract(point, '$.footnotes') AS VARCHAR), '[]') AS footnotes,
    TIMESTAMPTZ '2025-07-15 00:00:00+00' AS loaded_at
FROM (SELECT source_file, series_id, unnest(points) AS point FROM observations)
