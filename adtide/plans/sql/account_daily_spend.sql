-- Spend, impressions and clicks per ad account and UTC day, in the account's own currency.
WITH c AS (
  SELECT DISTINCT event_id, ad_id, user_id, cost_micros, revenue_micros, quantity, progress_pct, is_video,
         CAST(timezone('UTC', ts) AS DATE) AS day,
         upper(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS t
  FROM ad_events
  WHERE ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND ad_id IN (SELECT id FROM ads)
    AND upper(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) IN
        ('IMPRESSION', 'CLICK', 'PAGE_VIEW', 'ADD_TO_CART', 'START_CHECKOUT', 'PURCHASE', 'LEAD', 'SIGN_UP', 'OTHER')
),
ad AS (SELECT * FROM ads QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fetched_at DESC) = 1),
aset AS (SELECT * FROM ad_sets QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fetched_at DESC) = 1),
camp AS (SELECT * FROM campaigns QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fetched_at DESC) = 1),
h AS (
  SELECT ad.id AS ad_id, aset.id AS ad_set_id, camp.id AS campaign_id,
         CASE WHEN camp.id IS NOT NULL THEN camp._account_id ELSE ad.ad_account_id END AS account_id
  FROM ad LEFT JOIN aset ON ad.ad_set_id = aset.id LEFT JOIN camp ON aset.campaign_id = camp.id
)
, acct AS (
  SELECT id, currency_code FROM ad_accounts
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fetched_at DESC) = 1
)
SELECT h.account_id, c.day, acct.currency_code,
       CAST(coalesce(sum(c.cost_micros), 0) AS DECIMAL(38, 0)) * 0.000001 AS spend,
       count(*) FILTER (WHERE c.t = 'IMPRESSION') AS impressions,
       count(*) FILTER (WHERE c.t = 'CLICK') AS clicks
FROM c JOIN h ON c.ad_id = h.ad_id LEFT JOIN acct ON acct.id = h.account_id
WHERE h.account_id IS NOT NULL
GROUP BY h.account_id, c.day, acct.currency_code
