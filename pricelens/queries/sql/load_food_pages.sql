-- One row per food on each landed page.
SELECT source_file, fdc_id, raw_json, loaded_at, len(json_keys(raw_json)) AS field_count
FROM landed_foods
