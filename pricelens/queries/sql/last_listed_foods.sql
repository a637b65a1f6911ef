-- Each landed food's listing in the greatest file, and the last one there.
SELECT * FROM landed_foods
QUALIFY row_number() OVER (PARTITION BY fdc_id ORDER BY source_file DESC, place DESC) = 1
