-- Current campaigns, ad sets, ads and active ads per listed account.
WITH ad AS (SELECT * FROM ads QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fetched_at DESC) = 1),
aset AS (SELECT * FROM ad_sets QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fetched_at DESC) = 1),
camp AS (SELECT * FROM campaigns QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fetched_at DESC) = 1),
h AS (
  SELECT ad.id, ad.status,
         CASE WHEN camp.id IS NOT NULL THEN camp._account_id ELSE ad.ad_account_id END AS account_id
  FROM ad LEFT JOIN aset ON ad.ad_set_id = aset.id LEFT JOIN camp ON aset.campaign_id = camp.id)
SELECT a.id AS account_id,
       (SELECT count(*) FROM camp WHERE camp._account_id = a.id) AS campaigns,
       (SELECT count(*) FROM aset JOIN camp ON aset.campaign_id = camp.id WHERE camp._account_id = a.id) AS ad_sets,
       (SELECT count(*) FROM h WHERE h.account_id = a.id) AS ads,
       (SELECT count(*) FROM h WHERE h.account_id = a.id AND h.status = 'ACTIVE') AS active_ads
FROM (SELECT DISTINCT id FROM ad_accounts) a
