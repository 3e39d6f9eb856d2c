-- The latest landed record of each ad.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY _fetched_at DESC) AS rn FROM ads)
WHERE rn = 1
