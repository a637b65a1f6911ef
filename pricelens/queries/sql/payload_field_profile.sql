-- How often each top-level key occurs with each JSON type.
WITH payloads AS (
    SELECT 'food' AS payload_kind, raw_json FROM raw_nutrition
    UNION ALL
    SELECT CASE WHEN sheet_name <> 'Data' THEN 'other'
        WHEN contains(source_file, 'supplemental') THEN 'supplemental' ELSE 'main' END, raw_json
    FROM raw_prices_fmap
), objects AS (
    SELECT payload_kind, count(*) OVER (PARTITION BY payload_kind) AS kind_rows,
        CASE WHEN json_valid(raw_json) THEN raw_json END AS body
    FROM payloads
), fields AS (
    SELECT payload_kind, kind_rows, unnest(json_keys(body)) AS field_name,
        unnest(json_type(body, '$.*')) AS stored_as
    FROM objects
)
SELECT payload_kind, field_name,
    CASE WHEN stored_as = 'VARCHAR' THEN 'string'
        WHEN stored_as IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(stored_as) END AS json_type,
    count(*) AS row_count, kind_rows
FROM fields
GROUP BY ALL
