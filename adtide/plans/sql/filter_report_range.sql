-- Raw events of whole UTC days 2025-01-01 through 2025-12-31.
SELECT * FROM ad_events
WHERE ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
