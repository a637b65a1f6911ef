-- The streamed profile equals the one built in a batch.
SELECT * EXCLUDE (nutrient_name) FROM dim_nutrition
