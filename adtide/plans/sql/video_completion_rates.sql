-- Per ad, the share of started video impressions reaching each quartile, half-up to 6 places.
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
, v AS (
  SELECT ad_id, count(*) AS n, count(progress_pct) AS starts,
         count(*) FILTER (WHERE progress_pct >= 25) AS q1,
         count(*) FILTER (WHERE progress_pct >= 50) AS q2,
         count(*) FILTER (WHERE progress_pct >= 75) AS q3,
         count(*) FILTER (WHERE progress_pct >= 100) AS q4
  FROM c WHERE t = 'IMPRESSION' AND is_video GROUP BY ad_id
)
SELECT ad_id, n AS video_impressions, starts,
       CASE WHEN starts > 0 THEN CAST((2 * q1 * 1000000 + starts) // (2 * starts) AS DECIMAL(18, 0)) * 0.000001 END AS first_quartile_rate,
       CASE WHEN starts > 0 THEN CAST((2 * q2 * 1000000 + starts) // (2 * starts) AS DECIMAL(18, 0)) * 0.000001 END AS midpoint_rate,
       CASE WHEN starts > 0 THEN CAST((2 * q3 * 1000000 + starts) // (2 * starts) AS DECIMAL(18, 0)) * 0.000001 END AS third_quartile_rate,
       CASE WHEN starts > 0 THEN CAST((2 * q4 * 1000000 + starts) // (2 * starts) AS DECIMAL(18, 0)) * 0.000001 END AS completion_rate
FROM v
