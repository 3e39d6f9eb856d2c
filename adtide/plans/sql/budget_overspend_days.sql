-- Days an ad set's spend passed its daily budget, and the first day its running spend passed a lifetime budget.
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
, daily AS (
  SELECT h.ad_set_id, c.day, coalesce(sum(c.cost_micros), 0) AS spend
  FROM c JOIN h ON c.ad_id = h.ad_id WHERE h.ad_set_id IS NOT NULL
  GROUP BY h.ad_set_id, c.day
),
b AS (
  SELECT id AS ad_set_id, budget.type AS budget_type, budget.micro_amount AS amount, budget.currency AS currency
  FROM aset
  WHERE budget IS NOT NULL AND budget.micro_amount IS NOT NULL AND budget.type IN ('DAILY', 'LIFETIME')
),
running AS (
  SELECT ad_set_id, day, sum(spend) OVER (PARTITION BY ad_set_id ORDER BY day) AS spend FROM daily
)
SELECT d.ad_set_id, d.day, b.budget_type, b.amount AS budget_micros, d.spend AS spend_micros, b.currency
FROM daily d JOIN b ON d.ad_set_id = b.ad_set_id
WHERE b.budget_type = 'DAILY' AND d.spend > b.amount
UNION ALL
SELECT * FROM (
  SELECT r.ad_set_id, r.day, b.budget_type, b.amount AS budget_micros, r.spend AS spend_micros, b.currency
  FROM running r JOIN b ON r.ad_set_id = b.ad_set_id
  WHERE b.budget_type = 'LIFETIME' AND r.spend > b.amount
  QUALIFY row_number() OVER (PARTITION BY r.ad_set_id ORDER BY r.day) = 1
)
