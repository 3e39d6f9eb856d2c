-- Current campaigns numbered by updated_at (nulls first), ties by id.
WITH ad AS (SELECT * FROM ads QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fetched_at DESC) = 1),
aset AS (SELECT * FROM ad_sets QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fetched_at DESC) = 1),
camp AS (SELECT * FROM campaigns QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fetched_at DESC) = 1)
SELECT row_number() OVER (ORDER BY updated_at ASC NULLS FIRST, id COLLATE "C") AS position, *
FROM camp
