-- The current campaigns (latest fetch per id), as the JSON lines read back give them.
SELECT * FROM campaigns
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fetched_at DESC) = 1
