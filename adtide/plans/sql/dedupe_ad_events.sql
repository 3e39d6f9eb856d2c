-- One row per event id; copies are equal in every column.
SELECT DISTINCT * FROM ad_events
