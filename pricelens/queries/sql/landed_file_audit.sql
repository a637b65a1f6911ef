-- Each landed file's size and state, and what the readable JSON files hold.
WITH documents AS (
    SELECT 'nutrition' AS source, source_file, content FROM food_pages
    UNION ALL
    SELECT 'bls', source_file, content FROM series_responses
), classified AS (
    SELECT source, source_file, strlen(content) AS size_bytes,
        CASE WHEN source_file NOT LIKE '%.json' THEN 'ignored'
            WHEN NOT json_valid(content) THEN 'malformed'
            WHEN json_type(content) <> 'OBJECT' THEN 'malformed'
            ELSE 'ready' END AS state,
        CASE WHEN state = 'ready' AND source = 'nutrition' THEN content END AS page,
        CASE WHEN state = 'ready' AND source = 'bls' THEN content END AS response,
        json_text(page, 'totalPages') AS pages_text
    FROM documents
)
SELECT source, source_file, size_bytes, state,
    CASE WHEN page IS NOT NULL
        THEN coalesce(json_array_length(page, '$.foods'), 0)::BIGINT END AS food_count,
    as_integer(pages_text) AS total_pages,
    CASE WHEN response IS NOT NULL
        THEN coalesce(json_array_length(response, '$.Results.series'), 0)::BIGINT
    END AS series_count,
    CASE WHEN response IS NOT NULL THEN coalesce(json_text(response, 'status'), '?') END AS status
FROM classified
UNION ALL BY NAME
SELECT 'fmap' AS source, source_file, length(hex(content)) // 2 AS size_bytes,
    CASE WHEN source_file LIKE '%.xlsx' THEN 'ready' ELSE 'ignored' END AS state
FROM price_workbooks
