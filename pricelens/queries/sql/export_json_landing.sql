-- An export loses nothing.
SELECT source_file, fdc_id, raw_json, loaded_at FROM raw_nutrition
