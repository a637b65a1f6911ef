-- However the pages are delivered, the raw table equals a batch load of them.
SELECT * EXCLUDE (place) FROM landed_foods
