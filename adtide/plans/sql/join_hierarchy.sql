-- Each ad resolved to its listed ad set, campaign and account.
WITH ad AS (SELECT * FROM ads QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fetched_at DESC) = 1),
aset AS (SELECT * FROM ad_sets QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fetched_at DESC) = 1),
camp AS (SELECT * FROM campaigns QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fetched_at DESC) = 1)
SELECT ad.id AS ad_id, aset.id AS ad_set_id, camp.id AS campaign_id,
       CASE WHEN camp.id IS NOT NULL THEN camp._account_id ELSE ad.ad_account_id END AS account_id
FROM ad LEFT JOIN aset ON ad.ad_set_id = aset.id LEFT JOIN camp ON aset.campaign_id = camp.id
