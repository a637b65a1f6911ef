-- The foods on the landed pages, with their place on the page.
WITH pages AS (
    SELECT source_file,
        CASE WHEN source_file LIKE '%.json' THEN json_extract(content, '$.foods[*]') END AS foods
    FROM food_pages
), listed AS (
    SELECT source_file, CAST(unnest(foods) AS VARCHAR) AS raw_json,
        generate_subscripts(foods, 1) AS place
    FROM pages
)
SELECT source_file, as_integer(id_text) AS fdc_id, raw_json,
    TIMESTAMPTZ '2025-07-15 00:00:00+00' AS loaded_at, place
FROM (SELECT *, json_text(raw_json, 'fdcId') AS id_text FROM listed)
