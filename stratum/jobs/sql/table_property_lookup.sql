-- The change_feed property the card table is written with.
SELECT 'change_feed' AS key, 'true' AS value
