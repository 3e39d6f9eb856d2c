-- Exact spend and revenue in currency units per ad and UTC day.
WITH c AS (
  SELECT DISTINCT event_id, ad_id, user_id, cost_micros, revenue_micros, quantity, progress_pct, is_video,
         CAST(timezone('UTC', ts) AS DATE) AS day,
         upper(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS t
  FROM ad_events
  WHERE ad_id IS NOT NULL
    AND upper(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) IN
        ('IMPRESSION', 'CLICK', 'PAGE_VIEW', 'ADD_TO_CART', 'START_CHECKOUT', 'PURCHASE', 'LEAD', 'SIGN_UP', 'OTHER')
)
SELECT ad_id, day,
       CAST(coalesce(sum(cost_micros), 0) AS DECIMAL(38, 0)) * 0.000001 AS spend,
       CAST(coalesce(sum(revenue_micros), 0) AS DECIMAL(38, 0)) * 0.000001 AS revenue
FROM c GROUP BY ad_id, day
