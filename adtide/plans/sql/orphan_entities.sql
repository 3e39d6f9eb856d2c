-- Current ad sets and ads whose parent is null or not listed.
WITH ad AS (SELECT * FROM ads QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fetched_at DESC) = 1),
aset AS (SELECT * FROM ad_sets QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fetched_at DESC) = 1),
camp AS (SELECT * FROM campaigns QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fetched_at DESC) = 1)
SELECT 'ad_set' AS entity_type, id, campaign_id AS parent_id,
       CASE WHEN campaign_id IS NULL THEN 'null_parent' ELSE 'missing_parent' END AS problem, _account_id
FROM aset WHERE campaign_id IS NULL OR campaign_id NOT IN (SELECT id FROM campaigns)
UNION ALL
SELECT 'ad', id, ad_set_id,
       CASE WHEN ad_set_id IS NULL THEN 'null_parent' ELSE 'missing_parent' END, _account_id
FROM ad WHERE ad_set_id IS NULL OR ad_set_id NOT IN (SELECT id FROM ad_sets)
