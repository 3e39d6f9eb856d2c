-- Events and distinct users per campaign at each of the six funnel stages, zeros included.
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
, e AS (SELECT h.campaign_id, c.t, c.user_id FROM c JOIN h ON c.ad_id = h.ad_id WHERE h.campaign_id IS NOT NULL),
grid AS (
  SELECT campaign_id, s.stage_no, s.stage
  FROM (SELECT DISTINCT campaign_id FROM e),
       (SELECT unnest([{'stage_no': 1, 'stage': 'IMPRESSION'}, {'stage_no': 2, 'stage': 'CLICK'},
                       {'stage_no': 3, 'stage': 'PAGE_VIEW'}, {'stage_no': 4, 'stage': 'ADD_TO_CART'},
                       {'stage_no': 5, 'stage': 'START_CHECKOUT'}, {'stage_no': 6, 'stage': 'PURCHASE'}]) AS s)
)
SELECT g.campaign_id, g.stage_no, g.stage, count(e.t) AS events, count(DISTINCT e.user_id) AS users
FROM grid g LEFT JOIN e ON e.campaign_id = g.campaign_id AND e.t = g.stage
GROUP BY g.campaign_id, g.stage_no, g.stage
